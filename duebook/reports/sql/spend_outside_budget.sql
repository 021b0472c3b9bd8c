-- Spend of departments without a budget line, and of unknown accounts.
SELECT department, if(department IS NULL, 'UNKNOWN_ACCOUNT', 'NO_BUDGET') AS reason,
       count(*) AS invoice_count, sum(amount_usd) AS actual_usd
FROM clean_invoices LEFT JOIN clean_accounts a ON account_id = gl_account_id
WHERE NOT EXISTS (SELECT 1 FROM budget_lines b WHERE trim(b.department, ' ') = a.department)
GROUP BY ALL
