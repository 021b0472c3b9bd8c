-- Everything that duplicate pairs connect, named for its earliest invoice.
WITH RECURSIVE links AS (
    SELECT invoice_1 AS here, invoice_2 AS there FROM duplicate_invoice_pairs
    UNION ALL SELECT invoice_2, invoice_1 FROM duplicate_invoice_pairs
), reach(member, other) AS (
    SELECT here, here FROM links
    UNION SELECT member, there FROM reach JOIN links ON here = other
), grouped AS (
    SELECT member AS invoice_id, first(other ORDER BY invoice_date, other) AS cluster_id,
           count(*) AS cluster_size,
           sum(amount_usd) - first(amount_usd ORDER BY invoice_date, other) AS cluster_exposure_usd
    FROM reach JOIN clean_invoices ON clean_invoices.invoice_id = other
    GROUP BY member
)
SELECT invoice_id, vendor_id, invoice_date, amount_usd, cluster_id,
       invoice_id = cluster_id AS is_original, cluster_size, cluster_exposure_usd
FROM grouped JOIN clean_invoices USING (invoice_id)
