-- Spend by the category at invoice time and by today's category.
WITH back_then AS (
    SELECT coalesce(category, 'Unknown') AS category, count(*) AS invoices,
           count(DISTINCT vendor_id) AS vendors, sum(amount_usd) AS usd_then
    FROM versioned_invoices GROUP BY 1
), today AS (
    SELECT coalesce(category, 'Unknown') AS category, sum(amount_usd) AS usd_today
    FROM clean_invoices LEFT JOIN current_vendors USING (vendor_id) GROUP BY 1
)
SELECT category, coalesce(invoices, 0) AS invoice_count, coalesce(vendors, 0) AS vendor_count,
       coalesce(usd_then, 0) AS spend_usd,
       spend_usd / nullif(sum(usd_then) OVER (), 0) AS spend_ratio,
       coalesce(usd_today, 0) AS spend_today_usd
FROM back_then FULL JOIN today USING (category)
