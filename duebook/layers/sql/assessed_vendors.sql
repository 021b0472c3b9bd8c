-- Every raw vendor row of all extracts as read, with the reason why it is invalid, if any.
WITH delivered AS (
    SELECT 'raw_vendors' AS table_name, *, 1 AS extract_no FROM raw_vendors
    UNION ALL SELECT 'raw_vendors_update', *, 2 FROM raw_vendors_update
    UNION ALL SELECT 'raw_vendors_later', * FROM raw_vendors_later
), named AS (
    SELECT *, nullif(trim(vendor_name, ' '), '') AS name FROM delivered
)
SELECT r.table_name, r.extract_no,
       [coalesce(cell, '') FOR cell IN [r.vendor_id, r.vendor_name, r.category, r.region,
           r.payment_terms, r.currency, r.creation_date, r.last_update_date]] AS cells,
       nullif(trim(r.vendor_id, ' '), '') AS vendor_id,
       CASE WHEN name IN (upper(name), lower(name)) THEN array_to_string([
           CASE WHEN i = 1 OR contains(' !"#$%&()*+,-./:;<>?@[\]^_{|}~', name[i - 1])
                THEN upper(name[i]) ELSE lower(name[i]) END
           FOR i IN generate_series(1, length(name))], '')
       ELSE name END AS vendor_name,
       coalesce(c.label, 'Unknown') AS category,
       coalesce(g.label, 'Unknown') AS region,
       coalesce(upper(nullif(trim(r.payment_terms, ' '), '')), 'Unknown') AS payment_terms,
       MAP {'NET15': 15, 'NET30': 30, 'NET45': 45, 'NET60': 60, '2/10 NET30': 30}
           [upper(trim(r.payment_terms, ' '))] AS payment_terms_days,
       upper(nullif(trim(r.currency, ' '), '')) AS currency,
       created.day AS creation_date,
       updated.day AS last_update_date,
       nullif(concat_ws(',',
           CASE WHEN coalesce(r.payment_terms, '') = '' THEN 'MISSING_PAYMENT_TERMS' END,
           CASE WHEN coalesce(r.region, '') = '' THEN 'MISSING_REGION' END,
           CASE WHEN c.label IS NULL AND r.category <> '' THEN 'UNMAPPED_CATEGORY' END,
           CASE WHEN created.day IS NULL THEN 'UNPARSEABLE_CREATION_DATE' END,
           CASE WHEN updated.day IS NULL THEN 'UNPARSEABLE_LAST_UPDATE_DATE' END
       ), '') AS data_quality_flags,
       CASE WHEN (trim(r.vendor_id, ' ') <> '' AND name <> '' AND trim(r.currency, ' ') <> '')
                 IS NOT TRUE THEN 'MISSING_VALUE' END AS reason
FROM named r
LEFT JOIN vocabulary c
    ON c.column_name = 'category' AND upper(c.label) = upper(trim(r.category, ' '))
LEFT JOIN vocabulary g ON g.column_name = 'region' AND upper(g.label) = upper(trim(r.region, ' '))
LEFT JOIN date_readings created ON created.raw = r.creation_date
LEFT JOIN date_readings updated ON updated.raw = r.last_update_date
