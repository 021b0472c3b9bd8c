-- Valid messages with the vendor version in force on their invoice date.
SELECT m.*, version_number AS vendor_version, payment_terms
FROM valid_messages m
LEFT JOIN vendor_versions v ON v.vendor_id = m.vendor_id
    AND invoice_date BETWEEN effective_start_date AND effective_end_date
