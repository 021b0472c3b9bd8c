-- What became of the rows of each extract.
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS bronze_rows,
       bronze_rows - count(copies) AS repeated_rows,
       count(*) FILTER (reason <> 'ID_CONFLICT') AS invalid_rows,
       count(*) FILTER (reason = 'ID_CONFLICT') AS conflict_rows,
       count(copies) - count(reason) AS silver_rows
FROM extract_columns LEFT JOIN row_fates USING (table_name)
GROUP BY table_name
