-- Entered and USD totals per table and currency.
WITH amounts AS (
    SELECT 'raw_invoices' AS table_name, currency, amount, amount_usd FROM clean_invoices
    UNION ALL SELECT 'raw_purchase_orders', currency, po_amount, po_amount_usd FROM clean_orders
    UNION ALL SELECT 'raw_payments', currency, amount_paid, amount_paid_usd FROM clean_payments
)
SELECT table_name, currency, count(*) AS row_count, sum(amount) AS total_entered,
       sum(amount_usd) AS total_usd,
       total_usd - round(total_entered * rate_to_usd, 2) AS rounding_difference_usd,
       count(*) FILTER (currency <> 'USD' AND amount = amount_usd) AS unconverted_rows
FROM amounts JOIN fx_rates ON currency_code = currency
GROUP BY table_name, currency, rate_to_usd
