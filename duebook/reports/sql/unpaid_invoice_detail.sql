-- Every unpaid invoice with its aging band on 2026-08-15.
SELECT invoice_id, vendor_id, vendor_name, category, region, due_date,
       DATE '2026-08-15' - due_date AS days_overdue,
       CASE WHEN days_overdue <= 0 THEN 'Not Due' WHEN days_overdue <= 30 THEN '0-30 Days'
            WHEN days_overdue <= 60 THEN '31-60 Days' WHEN days_overdue <= 90 THEN '61-90 Days'
            ELSE '90+ Days' END AS aging_bucket,
       (1 + least(greatest(ceil(days_overdue / 30), 0), 4))::INT AS aging_sort,
       amount_usd AS outstanding_usd
FROM versioned_invoices
WHERE status = 'Unpaid'
