-- Every distinct match of a valid payment row with a valid invoice row.
SELECT DISTINCT payment_id, invoice_id, vendor_id, payment_date, amount_paid_usd,
       payment_date - invoice_date AS days_to_pay, greatest(payment_date - due_date, 0) AS days_late
FROM assessed_payments p JOIN assessed_invoices i USING (invoice_id)
WHERE p.reason IS NULL AND i.reason IS NULL AND feed_seq IS NULL
