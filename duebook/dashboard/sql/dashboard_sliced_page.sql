-- The aging page under the selection in which it opens.
SELECT sum(outstanding) AS total_outstanding_usd,
       sum(outstanding) FILTER (days_overdue <= 0) AS not_due_usd,
       sum(outstanding) FILTER (days_overdue BETWEEN 1 AND 30) AS days_1_to_30_usd,
       sum(outstanding) FILTER (days_overdue BETWEEN 31 AND 60) AS days_31_to_60_usd,
       sum(outstanding) FILTER (days_overdue BETWEEN 61 AND 90) AS days_61_to_90_usd,
       sum(outstanding) FILTER (days_overdue > 90) AS days_over_90_usd,
       sum(outstanding) FILTER (days_overdue > 0) AS total_overdue_usd,
       count(*) FILTER (days_overdue > 0) AS overdue_invoice_count,
       total_overdue_usd / nullif(total_outstanding_usd, 0) AS overdue_ratio,
       sum(paid) AS total_paid_usd, avg(days_to_pay) AS avg_dpo_days
FROM payables_activity
WHERE day BETWEEN DATE '2025-04-01' AND DATE '2026-07-31'
  AND category IN ('Raw Materials', 'IT Services', 'Logistics')
  AND region IN ('North America', 'EMEA')
