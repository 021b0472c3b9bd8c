-- The versions that follow from the two full vendor extracts.
WITH first_extract AS (
    SELECT * FROM clean_vendors WHERE table_name = 'raw_vendors' AND creation_date IS NOT NULL
), second_extract AS (
    SELECT * FROM clean_vendors WHERE table_name = 'raw_vendors_update'
), opened AS (
    SELECT *, 1 AS version_number, creation_date AS effective_start_date FROM first_extract
    UNION ALL
    SELECT *, 1, creation_date FROM second_extract
    WHERE creation_date IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM first_extract)
    UNION ALL
    SELECT s.*, 2, s.last_update_date
    FROM second_extract s JOIN first_extract f ON f.vendor_id = s.vendor_id
    WHERE (s.category <> f.category OR s.payment_terms <> f.payment_terms)
      AND s.last_update_date > f.creation_date
)
SELECT vendor_id, version_number, vendor_name, category, region, payment_terms,
       payment_terms_days, currency, effective_start_date,
       coalesce(lead(effective_start_date) OVER chain - 1, DATE '9999-12-31') AS effective_end_date,
       lead(version_number) OVER chain IS NULL AS is_current,
       creation_date AS source_creation_date, last_update_date AS source_last_update,
       data_quality_flags
FROM opened
WINDOW chain AS (PARTITION BY vendor_id ORDER BY version_number)
