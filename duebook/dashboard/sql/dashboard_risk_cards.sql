-- Duplicate pairs and match exceptions per category and region, with subtotals.
WITH risks AS (
    SELECT category, region, exposure_usd FROM view_duplicate_pairs
    UNION ALL SELECT category, region, NULL FROM billed_orders WHERE is_exception
), labelled AS (
    SELECT coalesce(category, 'Unknown') AS c, coalesce(region, 'Unknown') AS r, exposure_usd
    FROM risks
)
SELECT coalesce(c, 'All') AS category, coalesce(r, 'All') AS region,
       count(exposure_usd) AS duplicate_pairs, sum(exposure_usd) AS duplicate_exposure_usd,
       count(*) - count(exposure_usd) AS match_exceptions
FROM labelled
GROUP BY CUBE (c, r)
