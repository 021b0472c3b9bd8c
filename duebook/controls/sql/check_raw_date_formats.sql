-- The formats that occur in each date column.
WITH dated AS (
    SELECT table_name, column_name, coalesce(trim(value, ' '), '') AS written, day
    FROM extract_cells LEFT JOIN date_readings ON raw = value
)
SELECT table_name, column_name, count(*) FILTER (written = '') AS missing_values,
       count(day) FILTER (written LIKE '____-__-__') AS iso_values,
       count(day) FILTER (written LIKE '__/__/____') AS slash_values,
       count(day) FILTER (written LIKE '__-___-____') AS month_name_values,
       count(*) FILTER (written <> '' AND day IS NULL) AS unreadable_values,
       min(day) AS first_date, max(day) AS last_date
FROM (SELECT table_name, unnest(names) AS column_name FROM extract_columns)
LEFT JOIN dated USING (table_name, column_name)
WHERE suffix(column_name, '_date')
GROUP BY ALL
