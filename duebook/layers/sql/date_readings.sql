-- Every date text that occurs, with the day it names if it names one.
WITH texts AS (
    SELECT unnest([invoice_date, due_date]) AS raw FROM raw_invoices
    UNION SELECT unnest([invoice_date, due_date]) FROM invoice_feed
    UNION SELECT unnest([po_date, goods_receipt_date]) FROM raw_purchase_orders
    UNION SELECT payment_date FROM raw_payments
    UNION SELECT unnest([creation_date, last_update_date]) FROM raw_vendors
    UNION SELECT unnest([creation_date, last_update_date]) FROM raw_vendors_update
    UNION SELECT unnest([creation_date, last_update_date]) FROM raw_vendors_later
)
SELECT raw, try_strptime(trim(raw, ' '), ['%Y-%m-%d', '%m/%d/%Y', '%d-%b-%Y'])::DATE AS day
FROM texts
WHERE regexp_full_match(raw, ' *(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d-[A-Za-z]{3}-\d{4}) *')
  AND raw NOT LIKE '%0000%'
