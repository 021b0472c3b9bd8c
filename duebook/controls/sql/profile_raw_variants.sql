-- Every raw spelling of the labelled columns.
SELECT table_name, c.column_name, coalesce(value, '') AS raw_value,
       coalesce(v.label, 'Unknown') AS label, count(*) AS row_count
FROM extract_cells c
LEFT JOIN vocabulary v ON v.column_name = c.column_name AND upper(v.label) = upper(trim(value, ' '))
WHERE c.column_name IN (SELECT column_name FROM vocabulary)
GROUP BY ALL
