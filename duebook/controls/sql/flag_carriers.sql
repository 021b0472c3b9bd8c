-- The clean rows of the five flagged extracts, with their flags and money.
SELECT table_name, vendor_id AS record_id, data_quality_flags, NULL AS amount_usd,
       'Unknown' IN (payment_terms, region) AS imputed
FROM clean_vendors WHERE table_name <> 'raw_vendors_later'
UNION ALL
SELECT 'raw_purchase_orders', po_id, data_quality_flags, po_amount_usd, false
FROM silver_purchase_orders
UNION ALL
SELECT 'raw_invoices', invoice_id, data_quality_flags, amount_usd, false FROM silver_invoices
UNION ALL
SELECT 'raw_payments', payment_id, data_quality_flags, amount_paid_usd, false FROM silver_payments
