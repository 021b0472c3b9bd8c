-- Fact dates that lie outside the calendar of 2024 to 2027.
WITH dated AS (
    SELECT 'po_date' AS date_column, po_date AS day FROM clean_orders
    UNION ALL SELECT 'goods_receipt_date', goods_receipt_date FROM clean_orders
    UNION ALL SELECT 'invoice_date', invoice_date FROM clean_invoices
    UNION ALL SELECT 'due_date', due_date FROM clean_invoices
    UNION ALL SELECT 'payment_date', payment_date FROM clean_payments
)
SELECT date_column, count(day) AS dated_rows, min(day) AS first_date, max(day) AS last_date,
       count(*) FILTER (year(day) < 2024) AS rows_before,
       count(*) FILTER (year(day) > 2027) AS rows_after,
       count(DISTINCT day) FILTER (year(day) NOT BETWEEN 2024 AND 2027) AS missing_days,
       if(missing_days = 0, 'PASS', 'FAIL') AS result
FROM unnest(['po_date', 'goods_receipt_date', 'invoice_date', 'due_date', 'payment_date'])
    AS declared(date_column)
LEFT JOIN dated USING (date_column)
GROUP BY 1
