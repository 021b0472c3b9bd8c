-- Invoices that the later vendor extracts move to another version.
SELECT invoice_id, i.vendor_id, invoice_date, amount_usd,
       vendor_version AS old_version, v.version_number AS new_version,
       i.category AS old_category, v.category AS new_category,
       i.payment_terms AS old_terms, v.payment_terms AS new_terms
FROM versioned_invoices i
JOIN dim_vendor_extract_replay v ON v.vendor_id = i.vendor_id
    AND invoice_date BETWEEN v.effective_start_date AND v.effective_end_date
WHERE old_version IS DISTINCT FROM new_version
