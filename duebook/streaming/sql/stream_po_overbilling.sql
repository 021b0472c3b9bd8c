-- Orders billed above tolerance after all messages.
WITH opening AS (SELECT po_id, sum(amount) AS at_first FROM clean_invoices GROUP BY ALL)
SELECT po_id, o.vendor_id, po_amount, count(*) AS invoice_count, sum(amount) AS total_invoiced,
       total_invoiced - po_amount AS excess_amount,
       coalesce(at_first, 0) * 100 <= po_amount * 105 AS newly_over
FROM clean_orders o JOIN invoice_feed_upsert USING (po_id) LEFT JOIN opening USING (po_id)
WHERE po_amount > 0
GROUP BY po_id, o.vendor_id, po_amount, at_first
HAVING total_invoiced * 100 > po_amount * 105
