-- Clean orders with the vendor as it was on the order date.
SELECT o.*, v.version_number AS vendor_version, v.vendor_name, v.category, v.region, v.is_current
FROM clean_orders o
LEFT JOIN vendor_versions v ON v.vendor_id = o.vendor_id
    AND o.po_date BETWEEN v.effective_start_date AND v.effective_end_date
