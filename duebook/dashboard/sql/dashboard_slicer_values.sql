-- The values of the vendor slicers with their versions and vendors.
SELECT attribute, attribute_value, count(*) AS version_count,
       count(DISTINCT vendor_id) AS vendor_count,
       count(*) FILTER (is_current) AS current_vendor_count
FROM (
    SELECT vendor_id, is_current, unnest(['category', 'region', 'payment_terms']) AS attribute,
           unnest([category, region, payment_terms]) AS attribute_value
    FROM vendor_versions
)
GROUP BY ALL
