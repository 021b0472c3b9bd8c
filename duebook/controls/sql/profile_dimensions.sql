-- Rows, members and date span of the three dimensions.
SELECT 'dim_vendor' AS dimension, count(*) AS row_count, count(DISTINCT vendor_id) AS members,
       count(*) FILTER (is_current) AS current_rows, max(version_number) AS most_versions,
       min(effective_start_date) AS first_date, max(effective_start_date) AS last_date
FROM vendor_versions
UNION ALL
SELECT 'dim_date', count(*), count(DISTINCT date_key), NULL, NULL, min(full_date), max(full_date)
FROM dim_date
UNION ALL
SELECT 'dim_gl_account', count(*), count(DISTINCT account_id), NULL, NULL, NULL, NULL
FROM clean_accounts
