-- Clean invoices with the vendor as it was on the invoice date.
SELECT i.*, v.version_number AS vendor_version, v.vendor_name, v.category, v.region,
       v.payment_terms, v.payment_terms_days, v.effective_start_date, v.effective_end_date,
       v.is_current
FROM clean_invoices i
LEFT JOIN vendor_versions v ON v.vendor_id = i.vendor_id
    AND i.invoice_date BETWEEN v.effective_start_date AND v.effective_end_date
