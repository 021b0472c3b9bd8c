-- Vendors and terms whose invoices grant other than the standard days.
SELECT vendor_id, payment_terms, payment_terms_days AS standard_days, count(*) AS invoice_count,
       count(*) FILTER (deviation < 0) AS shorter_invoices,
       count(*) FILTER (deviation > 0) AS longer_invoices,
       coalesce(sum(amount_usd) FILTER (deviation < 0), 0) AS shorter_usd,
       avg(deviation) AS avg_deviation_days
FROM (SELECT *, due_date - invoice_date - payment_terms_days AS deviation FROM versioned_invoices)
GROUP BY ALL
HAVING bool_or(deviation <> 0)
