-- The median and tail of days to pay per vendor category.
SELECT category, count(*) AS payment_count, quantile_disc(days_to_pay, 0.5) AS p50_days,
       quantile_disc(days_to_pay, 0.9) AS p90_days, quantile_disc(days_to_pay, 0.99) AS p99_days
FROM (
    SELECT unnest([coalesce(category, 'Unknown'), 'All']) AS category, days_to_pay
    FROM versioned_payments WHERE vendor_id IS NOT NULL
)
GROUP BY ALL
