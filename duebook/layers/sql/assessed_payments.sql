-- Every raw payment as read, with the reason why it is invalid, if any.
SELECT *,
       CASE WHEN list_contains([trim(cell, ' ') FOR cell IN cells[1:5]], '')
                 THEN 'MISSING_VALUE'
            WHEN payment_date IS NULL THEN 'BAD_DATE'
            WHEN currency IS NULL THEN 'UNKNOWN_CURRENCY'
            WHEN amount_paid_usd IS NULL THEN 'BAD_AMOUNT' END AS reason
FROM (
    SELECT [coalesce(cell, '') FOR cell IN [r.payment_id, r.invoice_id, r.payment_date,
               r.amount_paid, r.currency, r.payment_method]] AS cells,
           nullif(trim(r.payment_id, ' '), '') AS payment_id,
           trim(r.invoice_id, ' ') AS invoice_id,
           paid.day AS payment_date,
           a.value AS amount_paid,
           fx.currency_code AS currency,
           TRY_CAST(round(a.value::DECIMAL(25, 2) * fx.rate_to_usd, 2) AS DECIMAL(15, 2))
               AS amount_paid_usd,
           coalesce(v.label, 'Unknown') AS payment_method
    FROM raw_payments r
    LEFT JOIN date_readings paid ON paid.raw = r.payment_date
    LEFT JOIN amount_readings a ON a.raw = r.amount_paid
    LEFT JOIN fx_rates fx ON fx.currency_code = upper(trim(r.currency, ' '))
    LEFT JOIN vocabulary v
        ON v.column_name = 'payment_method' AND upper(v.label) = upper(trim(r.payment_method, ' '))
)
