-- Invoices that the hand-kept vendor dimension would lose, double or bind in two ways.
WITH looked_up AS (
    SELECT invoice_id, i.vendor_id, invoice_date, amount_usd,
           count(*) FILTER (invoice_date <= effective_end_date) AS matching_versions,
           CASE WHEN matching_versions = 1
                THEN max(vendor_key) FILTER (invoice_date <= effective_end_date)
           END AS range_vendor_key,
           last(vendor_key ORDER BY effective_start_date, vendor_key) AS asof_vendor_key
    FROM clean_invoices i
    LEFT JOIN legacy_vendor_versions v
        ON v.vendor_id = i.vendor_id AND effective_start_date <= invoice_date
    GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN matching_versions = 0 THEN 'NO_VERSION'
               WHEN matching_versions > 1 THEN 'SEVERAL_VERSIONS'
               WHEN range_vendor_key <> asof_vendor_key THEN 'ROUTES_DISAGREE' END AS problem
FROM looked_up
WHERE problem IS NOT NULL
