-- The ten invoices that have been overdue longest.
SELECT row_number() OVER (ORDER BY days_overdue DESC, invoice_id) AS overdue_rank,
       invoice_id, vendor_id, vendor_name, due_date, days_overdue, outstanding_usd
FROM unpaid_invoice_detail
WHERE days_overdue > 0
QUALIFY overdue_rank <= 10
