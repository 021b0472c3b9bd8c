-- The raw rows that cannot enter Silver.
SELECT * FROM row_fates WHERE reason IS NOT NULL
