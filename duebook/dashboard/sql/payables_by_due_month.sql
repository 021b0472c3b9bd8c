-- Invoices by the month in which they fall due.
SELECT *,
       sum(coalesce(outstanding_usd, 0)) OVER (ORDER BY month_start) AS cumulative_outstanding_usd
FROM (
    SELECT date_trunc('month', due_date)::DATE AS month_start,
           year(due_date + INTERVAL 9 MONTH) AS fiscal_year,
           month(due_date + INTERVAL 9 MONTH) AS fiscal_period,
           count(*) AS invoice_count, sum(amount_usd) AS due_usd,
           sum(amount_usd) FILTER (status = 'Unpaid') AS outstanding_usd,
           sum(amount_usd) FILTER (status = 'Unpaid' AND due_date < DATE '2026-08-15')
               AS overdue_usd
    FROM clean_invoices
    GROUP BY ALL
)
