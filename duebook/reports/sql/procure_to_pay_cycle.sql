-- Each order's stage and cycle times.
WITH billed AS (
    SELECT po_id, count(*) AS invoices, sum(amount_usd) AS billed_usd,
           min(invoice_date) AS first_invoice_date,
           bool_and(invoice_id IN (SELECT invoice_id FROM clean_payments)) AS settled
    FROM clean_invoices GROUP BY po_id
), paid AS (
    SELECT po_id, count(*) AS payments, sum(amount_paid_usd) AS usd,
           max(payment_date) AS last_payment_date
    FROM clean_payments JOIN clean_invoices USING (invoice_id) GROUP BY po_id
)
SELECT po_id, vendor_id, po_date, coalesce(invoices, 0) AS invoice_count,
       coalesce(billed_usd, 0) AS invoiced_usd, first_invoice_date,
       coalesce(payments, 0) AS payment_count, coalesce(usd, 0) AS paid_usd, last_payment_date,
       CASE WHEN settled THEN 'Paid' WHEN invoices > 0 THEN 'Invoiced'
            WHEN goods_receipt_date IS NOT NULL THEN 'Received' ELSE 'Ordered' END AS stage,
       goods_receipt_date - po_date AS days_to_receipt,
       first_invoice_date - po_date AS days_to_first_invoice,
       CASE WHEN settled THEN last_payment_date - po_date END AS days_to_settle
FROM clean_orders LEFT JOIN billed USING (po_id) LEFT JOIN paid USING (po_id)
