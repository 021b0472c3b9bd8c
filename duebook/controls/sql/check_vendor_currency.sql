-- Documents in another currency than their vendor's.
WITH documents AS (
    SELECT 'order' AS kind, vendor_id, currency, po_date AS day FROM clean_orders
    UNION ALL SELECT 'invoice', vendor_id, currency, invoice_date FROM clean_invoices
    UNION ALL SELECT 'payment', vendor_id, currency, payment_date FROM versioned_payments
)
SELECT vendor_id, d.currency AS document_currency, v.currency AS master_currency,
       count(*) FILTER (kind = 'order') AS order_count,
       count(*) FILTER (kind = 'invoice') AS invoice_count,
       count(*) FILTER (kind = 'payment') AS payment_count,
       min(day) AS first_date, max(day) AS last_date
FROM documents d JOIN current_vendors v USING (vendor_id)
WHERE d.currency <> v.currency
GROUP BY ALL
