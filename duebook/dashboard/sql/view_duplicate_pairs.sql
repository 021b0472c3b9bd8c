-- Duplicate pairs with the vendor as it was on the date of the invoice with the lower id.
SELECT invoice_1, invoice_2, p.vendor_id, vendor_version, i.vendor_name, category, region,
       p.amount, p.currency, amount_usd AS exposure_usd, invoice_1_date, invoice_2_date,
       strftime(invoice_date, '%Y%m%d')::INT AS invoice_date_key, days_apart,
       invoice_1_status, invoice_2_status,
       ['Neither paid - block', 'One paid - hold second', 'Both paid - recover']
           [1 + (invoice_1_status = 'Paid')::INT + (invoice_2_status = 'Paid')::INT]
           AS recommended_action
FROM duplicate_invoice_pairs p JOIN versioned_invoices i ON invoice_id = invoice_1
