-- Every raw invoice and distinct feed message as read, with the reason why it is invalid, if any.
-- Rows of the extract have no feed_seq.
SELECT *,
       CASE WHEN list_contains([trim(cell, ' ') FOR cell IN cells[1:2] || cells[4:8]], '')
                 THEN 'MISSING_VALUE'
            WHEN invoice_date IS NULL OR due_date IS NULL THEN 'BAD_DATE'
            WHEN currency IS NULL THEN 'UNKNOWN_CURRENCY'
            WHEN amount_usd IS NULL THEN 'BAD_AMOUNT' END AS reason
FROM (
    SELECT [coalesce(cell, '') FOR cell IN [r.invoice_id, r.vendor_id, r.po_id, r.gl_account_id,
               r.invoice_date, r.due_date, r.amount, r.currency, r.status]] AS cells,
           r.feed_seq, r.sent_at,
           nullif(trim(r.invoice_id, ' '), '') AS invoice_id,
           trim(r.vendor_id, ' ') AS vendor_id,
           nullif(trim(r.po_id, ' '), '') AS po_id,
           trim(r.gl_account_id, ' ') AS gl_account_id,
           issued.day AS invoice_date,
           due.day AS due_date,
           a.value AS amount,
           fx.currency_code AS currency,
           TRY_CAST(round(a.value::DECIMAL(25, 2) * fx.rate_to_usd, 2) AS DECIMAL(15, 2))
               AS amount_usd,
           coalesce(v.label, 'Unknown') AS status
    FROM (SELECT * FROM raw_invoices UNION ALL BY NAME SELECT DISTINCT * FROM invoice_feed) r
    LEFT JOIN date_readings issued ON issued.raw = r.invoice_date
    LEFT JOIN date_readings due ON due.raw = r.due_date
    LEFT JOIN amount_readings a ON a.raw = r.amount
    LEFT JOIN fx_rates fx ON fx.currency_code = upper(trim(r.currency, ' '))
    LEFT JOIN vocabulary v
        ON v.column_name = 'status' AND upper(v.label) = upper(trim(r.status, ' '))
)
