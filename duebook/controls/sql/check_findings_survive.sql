-- How often each business finding occurs among the clean rows.
SELECT 'near_duplicate_pairs' AS finding, count(*) AS found FROM duplicate_invoice_pairs
UNION ALL SELECT 'non_po_invoices', count(*) - count(po_id) FROM clean_invoices
UNION ALL SELECT 'orders_beyond_tolerance', count(*) FROM billed_orders WHERE is_exception
UNION ALL SELECT 'late_payments', count(*) FROM versioned_payments WHERE days_late > 0
UNION ALL SELECT 'unpaid_invoices', count(*) FROM unpaid_invoice_detail
