-- The first valid row of each vendor id in each extract, with its raw cells.
SELECT * EXCLUDE (reason) FROM assessed_vendors
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY table_name, extract_no, vendor_id ORDER BY cells) = 1
