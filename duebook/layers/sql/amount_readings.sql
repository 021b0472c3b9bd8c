-- Every well-formed amount text that occurs, with its value in cents if that fits.
WITH texts AS (
    SELECT amount AS raw FROM raw_invoices
    UNION SELECT amount FROM invoice_feed
    UNION SELECT po_amount FROM raw_purchase_orders
    UNION SELECT amount_paid FROM raw_payments
)
SELECT raw, TRY_CAST(round(TRY_CAST(raw AS DECIMAL(38, 18)), 2) AS DECIMAL(15, 2)) AS value
FROM texts
WHERE regexp_full_match(raw, ' *[+-]?[0-9]+(\.[0-9]+)? *')
