-- Each vendor's invoices and payments with the balance after every entry.
WITH entries AS (
    SELECT 'INVOICE' AS entry_type, invoice_id AS entry_id, vendor_id,
           invoice_date AS entry_date, amount_usd AS entry_usd
    FROM clean_invoices
    UNION ALL
    SELECT 'PAYMENT', payment_id, vendor_id, payment_date, -amount_paid_usd
    FROM clean_payments JOIN clean_invoices USING (invoice_id)
)
SELECT *, row_number() OVER so_far AS entry_no, sum(entry_usd) OVER so_far AS balance_usd
FROM entries
WINDOW so_far AS (PARTITION BY vendor_id ORDER BY entry_date, entry_type, entry_id)
