-- Version 1 of each dated vendor of the first extract, without its surrogate key.
SELECT vendor_id, 1 AS version_number, vendor_name, category, region, payment_terms,
       payment_terms_days, currency, creation_date AS effective_start_date,
       DATE '9999-12-31' AS effective_end_date, true AS is_current,
       creation_date AS source_creation_date, last_update_date AS source_last_update,
       data_quality_flags
FROM clean_vendors
WHERE table_name = 'raw_vendors' AND creation_date IS NOT NULL
