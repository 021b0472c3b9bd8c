-- Clean payments with the dates and the vendor version of their invoice, if it exists.
SELECT p.*, i.vendor_id, i.vendor_version, i.category, i.region, i.is_current,
       i.invoice_date, i.due_date, i.amount_usd,
       p.payment_date - i.invoice_date AS days_to_pay,
       greatest(p.payment_date, i.due_date) - i.due_date AS days_late
FROM clean_payments p
LEFT JOIN versioned_invoices i USING (invoice_id)
