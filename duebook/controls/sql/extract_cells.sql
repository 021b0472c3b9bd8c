-- Every value of the six extracts with its table and column.
SELECT table_name, unnest(names) AS column_name, unnest(cells) AS value
FROM extract_rows JOIN extract_columns USING (table_name)
