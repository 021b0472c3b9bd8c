-- Each calendar month's payments beside those one and twelve months earlier.
WITH paid AS (
    SELECT month::DATE AS month_start, sum(amount_paid_usd) AS total_paid_usd
    FROM generate_series(DATE '2024-01-01', DATE '2027-12-01', INTERVAL 1 MONTH) AS months(month)
    LEFT JOIN clean_payments ON date_trunc('month', payment_date) = month
    GROUP BY ALL
)
SELECT *, lag(total_paid_usd) OVER in_order AS paid_prior_month_usd,
       lag(total_paid_usd, 12) OVER in_order AS paid_last_year_usd,
       (coalesce(total_paid_usd, 0) - paid_prior_month_usd) / nullif(paid_prior_month_usd, 0)
           AS paid_mom_ratio
FROM paid
WINDOW in_order AS (ORDER BY month_start)
