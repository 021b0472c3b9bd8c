-- The payables headline figures per category and region, with subtotals.
SELECT coalesce(a.category, 'All') AS category, coalesce(a.region, 'All') AS region,
       count(invoiced) AS invoice_count, sum(invoiced) AS total_invoiced_usd,
       sum(outstanding) AS total_outstanding_usd,
       sum(outstanding) FILTER (days_overdue > 0) AS total_overdue_usd,
       count(*) FILTER (days_overdue > 0) AS overdue_invoice_count,
       total_overdue_usd / nullif(total_outstanding_usd, 0) AS overdue_ratio,
       sum(paid) AS total_paid_usd, avg(days_to_pay) AS avg_dpo_days
FROM payables_activity a
GROUP BY CUBE (a.category, a.region)
