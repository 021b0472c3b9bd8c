-- Invoices whose payments contradict their status, currency, amount or date.
SELECT invoice_id, vendor_id, status, amount_usd, count(payment_id) AS payment_count,
       coalesce(sum(amount_paid_usd), 0) AS paid_usd,
       concat_ws(',',
           CASE WHEN status = 'Paid' AND payment_count = 0 THEN 'PAID_WITHOUT_PAYMENT' END,
           CASE WHEN status = 'Unpaid' AND payment_count > 0 THEN 'UNPAID_WITH_PAYMENT' END,
           CASE WHEN payment_count > 1 THEN 'SEVERAL_PAYMENTS' END,
           CASE WHEN bool_or(p.currency <> i.currency) THEN 'CURRENCY_DIFFERS'
                WHEN sum(amount_paid) <> amount THEN 'AMOUNT_DIFFERS' END,
           CASE WHEN bool_or(payment_date - invoice_date NOT BETWEEN 0 AND 364)
                THEN 'IMPLAUSIBLE_DATE' END
       ) AS problems
FROM clean_invoices i LEFT JOIN clean_payments p USING (invoice_id)
GROUP BY invoice_id, vendor_id, status, amount, amount_usd
HAVING problems <> ''
