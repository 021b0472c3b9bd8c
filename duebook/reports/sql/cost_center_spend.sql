-- Spend per department and cost centre, with a total row.
SELECT grouping(a.department) = 1 AS is_total, coalesce(a.department, 'Total') AS department,
       coalesce(a.cost_center, 'Total') AS cost_center, count(invoice_id) AS invoice_count,
       coalesce(sum(amount_usd), 0) AS actual_usd
FROM clean_accounts a LEFT JOIN clean_invoices ON account_id = gl_account_id
GROUP BY GROUPING SETS ((a.department, a.cost_center), ())
