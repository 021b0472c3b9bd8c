-- Spend without an order, or with an unknown one, per department and fiscal quarter.
SELECT coalesce(a.department, 'Unknown') AS department,
       year(invoice_date + INTERVAL 9 MONTH) AS fiscal_year,
       quarter(invoice_date + INTERVAL 9 MONTH) AS fiscal_quarter,
       count(*) AS invoice_count, sum(amount_usd) AS spend_usd,
       count(*) FILTER (i.po_id IS NULL) AS non_po_invoices,
       coalesce(sum(amount_usd) FILTER (i.po_id IS NULL), 0) AS non_po_usd,
       count(i.po_id) - count(o.po_id) AS unknown_po_invoices,
       coalesce(sum(amount_usd) FILTER (o.po_id IS NULL), 0) - non_po_usd AS unknown_po_usd,
       non_po_usd / nullif(spend_usd, 0) AS non_po_ratio
FROM clean_invoices i
LEFT JOIN clean_accounts a ON a.account_id = i.gl_account_id
LEFT JOIN clean_orders o ON o.po_id = i.po_id
GROUP BY 1, 2, 3
