-- Vendors connected by a shared name or by billing each other's orders.
WITH RECURSIVE vendors AS (
    SELECT vendor_id,
           nullif(regexp_replace(upper(vendor_name), '[ [:punct:]]', '', 'g'), '') AS name
    FROM current_vendors
), billing AS (
    SELECT DISTINCT i.vendor_id AS here, o.vendor_id AS there
    FROM clean_invoices i JOIN clean_orders o USING (po_id)
    WHERE i.vendor_id IN (SELECT vendor_id FROM vendors)
      AND o.vendor_id IN (SELECT vendor_id FROM vendors)
), links AS (
    SELECT here, there FROM billing
    UNION SELECT there, here FROM billing
    UNION SELECT a.vendor_id, b.vendor_id FROM vendors a JOIN vendors b USING (name)
), reach(vendor_id, other) AS (
    SELECT vendor_id, vendor_id FROM vendors
    UNION SELECT there, other FROM reach JOIN links ON here = vendor_id WHERE other < there
), members AS (
    SELECT vendor_id, min(other) AS group_id,
           (SELECT coalesce(sum(amount_usd), 0) FROM clean_invoices WHERE vendor_id = r.vendor_id)
               AS usd
    FROM reach r GROUP BY vendor_id
)
SELECT vendor_id, group_id, count(*) OVER whole AS group_size, usd AS vendor_spend_usd,
       sum(usd) OVER whole AS group_spend_usd
FROM members
WINDOW whole AS (PARTITION BY group_id)
