-- Orders that invoices name, with their variance and its unrounded classification.
SELECT *, total_invoiced - po_amount AS variance_amount,
       sign(variance_amount) * sign(po_amount) * 0.01 * (
           (abs(variance_amount) * 2000000 + abs(po_amount) * 100)::HUGEINT
           // nullif(abs(po_amount) * 200, 0)::HUGEINT
       )::DECIMAL(25, 0) AS pct_variance,
       po_amount > 0 AND abs(variance_amount) * 20 > po_amount AS is_exception,
       CASE WHEN po_amount = 0 THEN 'Unassessable'
            WHEN variance_amount * sign(po_amount) * 20 > abs(po_amount) THEN 'Over-billed'
            WHEN variance_amount * sign(po_amount) * 20 < -abs(po_amount) THEN 'Under-billed'
            ELSE 'Within tolerance' END AS exception_type
FROM versioned_orders
JOIN (
    SELECT po_id, count(*) AS invoice_count, sum(amount) AS total_invoiced,
           sum(amount_usd) AS total_invoiced_usd,
           string_agg(invoice_id, ', ' ORDER BY invoice_id) AS invoice_ids
    FROM clean_invoices GROUP BY ALL
) USING (po_id)
