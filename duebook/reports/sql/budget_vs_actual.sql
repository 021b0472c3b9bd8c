-- Budget against spend per budgeted department, with a total row.
WITH planned AS (
    SELECT trim(department, ' ') AS name, sum(budget_usd) AS budget
    FROM budget_lines WHERE name <> '' GROUP BY ALL
), spent AS (
    SELECT department AS name, sum(amount_usd) AS actual
    FROM clean_invoices JOIN clean_accounts ON account_id = gl_account_id GROUP BY ALL
)
SELECT grouping(name) = 1 AS is_total, coalesce(name, 'Total') AS department,
       coalesce(sum(budget), 0) AS budget_usd, coalesce(sum(actual), 0) AS actual_usd,
       actual_usd - budget_usd AS variance_usd,
       if(budget_usd = 0, 0, variance_usd / budget_usd) AS variance_ratio,
       if(variance_usd > 0, 'Over', 'Within') AS budget_status
FROM planned LEFT JOIN spent USING (name)
GROUP BY ROLLUP (name)
