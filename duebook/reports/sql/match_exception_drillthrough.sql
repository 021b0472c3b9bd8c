-- The invoices of over-billed and under-billed orders, with the total billed so far.
SELECT invoice_id, po_id, exception_type, po_amount, i.vendor_id, invoice_date, amount, i.currency,
       status,
       sum(amount) OVER (PARTITION BY po_id ORDER BY invoice_date, invoice_id) AS billed_to_date
FROM clean_invoices i JOIN billed_orders USING (po_id)
WHERE exception_type IN ('Over-billed', 'Under-billed')
