-- Every raw order as read, with the reason why it is invalid, if any.
SELECT *,
       CASE WHEN list_contains([trim(cell, ' ') FOR cell IN cells[1:5]], '')
                 THEN 'MISSING_VALUE'
            WHEN po_date IS NULL THEN 'BAD_DATE'
            WHEN currency IS NULL THEN 'UNKNOWN_CURRENCY'
            WHEN po_amount_usd IS NULL THEN 'BAD_AMOUNT' END AS reason
FROM (
    SELECT [coalesce(cell, '') FOR cell IN [r.po_id, r.vendor_id, r.po_date, r.po_amount,
               r.currency, r.goods_receipt_date, r.po_status]] AS cells,
           nullif(trim(r.po_id, ' '), '') AS po_id,
           trim(r.vendor_id, ' ') AS vendor_id,
           ordered.day AS po_date,
           a.value AS po_amount,
           fx.currency_code AS currency,
           TRY_CAST(round(a.value::DECIMAL(25, 2) * fx.rate_to_usd, 2) AS DECIMAL(15, 2))
               AS po_amount_usd,
           received.day AS goods_receipt_date,
           coalesce(v.label, 'Unknown') AS po_status
    FROM raw_purchase_orders r
    LEFT JOIN date_readings ordered ON ordered.raw = r.po_date
    LEFT JOIN date_readings received ON received.raw = r.goods_receipt_date
    LEFT JOIN amount_readings a ON a.raw = r.po_amount
    LEFT JOIN fx_rates fx ON fx.currency_code = upper(trim(r.currency, ' '))
    LEFT JOIN vocabulary v
        ON v.column_name = 'po_status' AND upper(v.label) = upper(trim(r.po_status, ' '))
)
