-- Every risk figure of each invoicing vendor.
WITH spend AS (
    SELECT vendor_id, sum(amount_usd) AS spend_usd,
           sum(if(status = 'Unpaid' AND due_date < DATE '2026-08-15', amount_usd, 0))
               AS overdue_usd,
           sum(if(po_id IS NULL, amount_usd, 0)) AS non_po_usd
    FROM clean_invoices GROUP BY ALL
)
SELECT vendor_id, vendor_name, spend_usd,
       spend_usd / nullif(sum(spend_usd) OVER (), 0) AS spend_ratio, overdue_usd, non_po_usd,
       (SELECT avg(days_to_pay) FROM versioned_payments WHERE vendor_id = s.vendor_id)
           AS avg_dpo_days,
       (SELECT count(*) FROM versioned_payments WHERE vendor_id = s.vendor_id AND days_late > 0)
           AS late_payments,
       (SELECT count(*) FROM duplicate_invoice_pairs WHERE vendor_id = s.vendor_id)
           AS duplicate_pairs,
       (SELECT count(*) FROM billed_orders WHERE vendor_id = s.vendor_id AND is_exception)
           AS match_exceptions
FROM spend s LEFT JOIN current_vendors USING (vendor_id)
