-- Rows that refer to nothing, per relationship.
WITH vendors AS (
    SELECT vendor_id FROM clean_vendors WHERE table_name <> 'raw_vendors_later'
), links AS (
    SELECT 'invoices -> vendors' AS relationship, vendor_id AS target,
           vendor_id IN (SELECT vendor_id FROM vendors) AS resolves
    FROM clean_invoices
    UNION ALL
    SELECT 'invoices -> purchase_orders', po_id, po_id IN (SELECT po_id FROM clean_orders)
    FROM clean_invoices
    UNION ALL
    SELECT 'invoices -> gl_accounts', gl_account_id,
           gl_account_id IN (SELECT account_id FROM clean_accounts)
    FROM clean_invoices
    UNION ALL
    SELECT 'payments -> invoices', invoice_id, invoice_id IN (SELECT invoice_id FROM clean_invoices)
    FROM clean_payments
    UNION ALL
    SELECT 'purchase_orders -> vendors', vendor_id, vendor_id IN (SELECT vendor_id FROM vendors)
    FROM clean_orders
)
SELECT relationship, count(target) AS checked_rows,
       count(links.relationship) - count(target) AS null_references,
       count(target) FILTER (NOT resolves) AS orphan_rows,
       count(DISTINCT target) FILTER (NOT resolves) AS orphan_ids,
       if(orphan_rows = 0, 'PASS', 'FAIL') AS result
FROM unnest(['invoices -> vendors', 'invoices -> purchase_orders', 'invoices -> gl_accounts',
             'payments -> invoices', 'purchase_orders -> vendors']) AS declared(relationship)
LEFT JOIN links USING (relationship)
GROUP BY 1
