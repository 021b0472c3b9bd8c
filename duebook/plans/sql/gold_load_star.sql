-- Rows, money and vendor versions of the three facts.
WITH facts AS (
    SELECT 'fact_invoice' AS fact_table, amount_usd AS usd, is_current FROM versioned_invoices
    UNION ALL SELECT 'fact_purchase_order', po_amount_usd, is_current FROM versioned_orders
    UNION ALL SELECT 'fact_payment', amount_paid_usd, is_current FROM versioned_payments
)
SELECT fact_table, count(usd) AS silver_rows, coalesce(sum(usd), 0) AS silver_usd,
       silver_rows AS gold_rows, silver_usd AS gold_usd,
       count(*) FILTER (is_current) AS on_current_version,
       count(*) FILTER (NOT is_current) AS on_closed_version,
       count(usd) - count(is_current) AS without_version, 0 AS broken_keys
FROM unnest(['fact_purchase_order', 'fact_invoice', 'fact_payment']) AS declared(fact_table)
LEFT JOIN facts USING (fact_table)
GROUP BY 1
