-- Whether each match exception would clear without its suspected copies.
WITH marked AS (
    SELECT po_id, amount, invoice_id IN (SELECT invoice_2 FROM duplicate_invoice_pairs) AS is_copy
    FROM clean_invoices
)
SELECT po_id, vendor_id, po_amount, total_invoiced, count(*) FILTER (is_copy) AS copy_count,
       coalesce(sum(amount) FILTER (NOT is_copy), 0) AS total_without_copies,
       CASE WHEN copy_count = 0 THEN 'PRICE'
            WHEN abs(total_without_copies - po_amount) * 20 <= po_amount THEN 'DUPLICATE'
            ELSE 'BOTH' END AS cause
FROM billed_orders JOIN marked USING (po_id)
WHERE is_exception
GROUP BY po_id, vendor_id, po_amount, total_invoiced
