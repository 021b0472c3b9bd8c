-- The versions of vendors that changed, with the invoices that fall into each.
WITH periods AS (
    SELECT v.vendor_id, version_number, vendor_name, payment_terms, effective_start_date,
           effective_end_date, count(invoice_id) AS invoice_count,
           min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
    FROM vendor_versions v
    LEFT JOIN clean_invoices i ON i.vendor_id = v.vendor_id
        AND invoice_date BETWEEN effective_start_date AND effective_end_date
    GROUP BY ALL
)
SELECT *, count(first_invoice_date) OVER vendor > 1 AS straddled,
       count(DISTINCT if(invoice_count > 0, payment_terms, NULL)) OVER vendor
           AS distinct_terms_invoiced
FROM periods
WINDOW vendor AS (PARTITION BY vendor_id)
QUALIFY count(*) OVER vendor > 1
