-- The vendor versions after all later extracts, without their surrogate keys.
WITH RECURSIVE later AS (
    SELECT vendor_id, extract_no, vendor_name, category, region, payment_terms, payment_terms_days,
           currency, creation_date AS source_creation_date, last_update_date AS source_last_update
    FROM clean_vendors WHERE table_name = 'raw_vendors_later'
), starting AS (
    SELECT *, 1 AS version_number, source_creation_date AS effective_start_date, true AS may_change
    FROM later
    WHERE source_creation_date IS NOT NULL
      AND vendor_id NOT IN (SELECT vendor_id FROM vendor_versions)
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY extract_no) = 1
    UNION ALL BY NAME
    SELECT * EXCLUDE (effective_end_date, is_current, data_quality_flags), is_current AS may_change
    FROM vendor_versions
), opened AS (
    SELECT * FROM starting
    UNION ALL
    (SELECT l.*, v.version_number + 1, l.source_last_update, true
     FROM opened v JOIN later l ON l.vendor_id = v.vendor_id
     WHERE may_change AND (v.extract_no IS NULL OR l.extract_no > v.extract_no)
       AND (l.category <> v.category OR l.payment_terms <> v.payment_terms)
       AND l.source_last_update > v.effective_start_date
     QUALIFY row_number() OVER (PARTITION BY l.vendor_id ORDER BY l.extract_no) = 1)
)
SELECT vendor_id, version_number, vendor_name, category, region, payment_terms,
       payment_terms_days, currency, effective_start_date,
       coalesce(lead(effective_start_date) OVER chain - 1, DATE '9999-12-31') AS effective_end_date,
       lead(version_number) OVER chain IS NULL AS is_current,
       source_creation_date, source_last_update
FROM opened
WINDOW chain AS (PARTITION BY vendor_id ORDER BY version_number)
