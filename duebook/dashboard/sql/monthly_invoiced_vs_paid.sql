-- Invoiced and paid money per month.
SELECT date_trunc('month', day)::DATE AS month_start,
       strftime(day, '%b ') || year(day) AS month_year,
       count(invoiced) AS invoice_count, sum(invoiced) AS invoiced_usd,
       count(paid) AS payment_count, sum(paid) AS paid_usd
FROM payables_activity
GROUP BY ALL
