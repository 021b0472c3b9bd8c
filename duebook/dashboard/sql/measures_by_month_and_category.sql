-- All fourteen headline measures per month and vendor category, with no slicer set.
WITH activity AS (
    SELECT * FROM payables_activity
    UNION ALL BY NAME
    SELECT category, (day + INTERVAL 1 MONTH)::DATE AS day, paid AS paid_month_before
    FROM payables_activity a
    WHERE paid IS NOT NULL AND a.day <= DATE '9999-11-30'
    UNION ALL BY NAME
    SELECT category, (day + INTERVAL 12 MONTH)::DATE AS day, paid AS paid_year_before
    FROM payables_activity a
    WHERE paid IS NOT NULL AND a.day <= DATE '9998-12-31'
    UNION ALL BY NAME
    SELECT coalesce(category, 'Unknown') AS category, invoice_1_date AS day, exposure_usd
    FROM view_duplicate_pairs
    UNION ALL BY NAME
    SELECT coalesce(category, 'Unknown') AS category, po_date AS day, po_id AS order_to_review
    FROM view_three_way_match WHERE match_status = 'Exception - Review'
), months AS (
    SELECT date_trunc('month', day)::DATE AS month_start, category,
           count(invoiced) AS invoice_count, sum(invoiced) AS total_invoiced_usd,
           sum(outstanding) AS total_outstanding_usd,
           sum(outstanding) FILTER (days_overdue > 0) AS total_overdue_usd,
           count(*) FILTER (days_overdue > 0) AS overdue_invoice_count,
           sum(paid) AS total_paid_usd, avg(days_to_pay) AS avg_dpo_days,
           sum(paid_year_before) AS paid_last_year_usd, sum(paid_month_before) AS month_before,
           count(exposure_usd) AS duplicate_pairs, sum(exposure_usd) AS duplicate_exposure_usd,
           count(order_to_review) AS match_exceptions
    FROM activity GROUP BY ALL
)
SELECT month_start, category, invoice_count, total_invoiced_usd, total_outstanding_usd,
       total_overdue_usd, overdue_invoice_count,
       total_overdue_usd / nullif(total_outstanding_usd, 0) AS overdue_ratio,
       CASE WHEN invoice_count > 0 THEN
           sum(total_invoiced_usd) OVER (PARTITION BY month_start ORDER BY total_invoiced_usd DESC)
           / nullif(sum(total_invoiced_usd) OVER (PARTITION BY month_start), 0)
       END AS cumulative_spend_ratio,
       total_paid_usd, avg_dpo_days, paid_last_year_usd,
       (coalesce(total_paid_usd, 0) - month_before) / nullif(month_before, 0) AS paid_mom_ratio,
       duplicate_pairs, duplicate_exposure_usd, match_exceptions
FROM months
