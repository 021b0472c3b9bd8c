-- The invoice fact, without its vendor key.
SELECT invoice_id, vendor_id, vendor_version, account_key, gl_account_id, po_id,
       strftime(invoice_date, '%Y%m%d')::INT AS invoice_date_key, invoice_date,
       strftime(due_date, '%Y%m%d')::INT AS due_date_key, due_date, amount, currency, amount_usd,
       status, po_id IS NULL AS is_non_po_spend, due_date - invoice_date AS term_days
FROM versioned_invoices LEFT JOIN dim_gl_account ON account_id = gl_account_id
