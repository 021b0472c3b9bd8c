-- Rows and money per table and flag.
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY table_name) AS table_rows,
           coalesce(data_quality_flags, if(imputed, 'IMPUTED_WITHOUT_FLAG', 'NONE')) AS flags
    FROM flag_carriers
)
SELECT table_name, flag, count(*) AS row_count, count(*) / min(table_rows) AS row_ratio,
       sum(amount_usd) AS total_usd
FROM (SELECT *, unnest(string_split(flags, ',')) AS flag FROM sized)
GROUP BY ALL
