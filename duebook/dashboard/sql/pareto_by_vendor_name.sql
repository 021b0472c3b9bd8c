-- Spend per vendor name with the share held by all names that spend at least as much.
SELECT name AS vendor_name, usd AS total_invoiced_usd,
       sum(usd) OVER (ORDER BY usd DESC) / nullif(sum(usd) OVER (), 0) AS cumulative_spend_ratio
FROM (
    SELECT coalesce(vendor_name, 'Unknown') AS name, sum(amount_usd) AS usd
    FROM versioned_invoices GROUP BY ALL
)
