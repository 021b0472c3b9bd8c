-- Each billed order's percentage variance under its exception type.
SELECT po_id, vendor_name,
       max(pct_variance) FILTER (exception_type = 'Over-billed') AS over_billed,
       max(pct_variance) FILTER (exception_type = 'Under-billed') AS under_billed,
       max(pct_variance) FILTER (exception_type = 'Within tolerance') AS within_tolerance,
       bool_or(po_amount = 0) AS unassessable
FROM billed_orders
GROUP BY ALL
