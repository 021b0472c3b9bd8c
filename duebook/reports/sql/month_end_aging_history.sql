-- The aging bands at each month end from September 2024 to July 2026.
WITH month_ends AS (
    SELECT last_day(month) AS month_end
    FROM generate_series(DATE '2024-09-01', DATE '2026-07-01', INTERVAL 1 MONTH) AS months(month)
)
SELECT month_end,
       CASE WHEN month_end <= due_date THEN 'Not Due'
            WHEN month_end <= due_date + 30 THEN '0-30 Days'
            WHEN month_end <= due_date + 60 THEN '31-60 Days'
            WHEN month_end <= due_date + 90 THEN '61-90 Days'
            ELSE '90+ Days' END AS aging_bucket,
       count(*) AS invoice_count, sum(amount_usd) AS outstanding_usd
FROM month_ends JOIN clean_invoices i ON i.invoice_date <= month_end
WHERE NOT EXISTS (
    SELECT 1 FROM clean_payments p WHERE p.invoice_id = i.invoice_id AND payment_date <= month_end
)
GROUP BY ALL
