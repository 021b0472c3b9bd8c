-- Every distinct raw row with its copies and the reason it stays out of Silver, if it does.
WITH assessed AS (
    SELECT table_name, vendor_id AS record_id, reason, cells
    FROM assessed_vendors WHERE table_name <> 'raw_vendors_later'
    UNION ALL SELECT 'raw_gl_accounts', account_id, reason, cells FROM assessed_accounts
    UNION ALL SELECT 'raw_purchase_orders', po_id, reason, cells FROM assessed_orders
    UNION ALL SELECT 'raw_payments', payment_id, reason, cells FROM assessed_payments
    UNION ALL
    SELECT 'raw_invoices', invoice_id, reason, cells FROM assessed_invoices WHERE feed_seq IS NULL
)
SELECT table_name, record_id,
       coalesce(a.reason, if(row_number() OVER rivals > 1, 'ID_CONFLICT', NULL)) AS reason,
       count(*) AS copies, array_to_string(cells, '|') AS raw_row
FROM assessed a
GROUP BY table_name, record_id, a.reason, cells
WINDOW rivals AS (PARTITION BY table_name, record_id, a.reason ORDER BY cells)
