-- The fields in which the two vendor extracts differ.
WITH fields AS (
    SELECT table_name, vendor_id, unnest(names) AS column_name, unnest(cells) AS raw,
           unnest([vendor_id, vendor_name, category, region, payment_terms, currency,
                   creation_date::VARCHAR, last_update_date::VARCHAR]) AS reading
    FROM clean_vendors JOIN extract_columns USING (table_name)
)
SELECT vendor_id, column_name,
       CASE WHEN b.raw IS NULL THEN 'DROPPED' WHEN a.raw IS NULL THEN 'ADDED'
            WHEN a.reading IS NOT DISTINCT FROM b.reading THEN 'COSMETIC'
            WHEN column_name IN ('category', 'payment_terms') THEN 'TRACKED'
            ELSE 'UNTRACKED' END AS kind,
       CASE WHEN column_name <> 'vendor_id' THEN nullif(a.raw, '') END AS raw_before,
       CASE WHEN column_name <> 'vendor_id' THEN nullif(b.raw, '') END AS raw_after
FROM (SELECT * FROM fields WHERE table_name = 'raw_vendors') a
FULL JOIN (SELECT * FROM fields WHERE table_name = 'raw_vendors_update') b
    USING (vendor_id, column_name)
WHERE if(column_name = 'vendor_id', a.raw IS NULL OR b.raw IS NULL, a.raw <> b.raw)
