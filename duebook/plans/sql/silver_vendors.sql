-- The clean rows of both full vendor extracts.
SELECT * EXCLUDE (table_name, cells), data_quality_flags IS NOT NULL AS is_dq_flagged
FROM clean_vendors
WHERE table_name <> 'raw_vendors_later'
