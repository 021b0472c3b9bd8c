-- Invoices and payments side by side, each on its own date and under its own vendor version.
SELECT coalesce(category, 'Unknown') AS category, coalesce(region, 'Unknown') AS region,
       invoice_date AS day, amount_usd AS invoiced,
       CASE WHEN status = 'Unpaid' THEN amount_usd END AS outstanding,
       CASE WHEN status = 'Unpaid' THEN DATE '2026-08-15' - due_date END AS days_overdue
FROM versioned_invoices
UNION ALL BY NAME
SELECT coalesce(category, 'Unknown') AS category, coalesce(region, 'Unknown') AS region,
       payment_date AS day, amount_paid_usd AS paid, days_to_pay
FROM versioned_payments
