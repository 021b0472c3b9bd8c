-- Nulls, padding, spellings and lengths of every raw column.
SELECT table_name, column_name, count(c.table_name) AS row_count,
       row_count - count(value) AS null_values, count(*) FILTER (value = '') AS empty_values,
       count(*) FILTER (prefix(value, ' ') OR suffix(value, ' ')) AS padded_values,
       count(DISTINCT value) AS raw_variants,
       count(DISTINCT upper(trim(value, ' '))) AS canonical_values,
       max(length(value)) AS max_length
FROM (SELECT table_name, unnest(names) AS column_name FROM extract_columns)
LEFT JOIN extract_cells c USING (table_name, column_name)
GROUP BY 1, 2
