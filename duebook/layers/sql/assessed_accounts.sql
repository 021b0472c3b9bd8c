-- Every raw account as read, with the reason why it is invalid, if any.
SELECT *,
       CASE WHEN list_count([account_id, account_name, cost_center, department]) < 4
            THEN 'MISSING_VALUE' END AS reason
FROM (
    SELECT [coalesce(cell, '') FOR cell IN
               [r.account_id, r.account_name, r.cost_center, r.department]] AS cells,
           nullif(trim(r.account_id, ' '), '') AS account_id,
           nullif(trim(r.account_name, ' '), '') AS account_name,
           upper(nullif(trim(r.cost_center, ' '), '')) AS cost_center,
           nullif(trim(r.department, ' '), '') AS department
    FROM raw_gl_accounts r
)
