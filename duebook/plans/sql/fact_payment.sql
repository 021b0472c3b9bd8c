-- The payment fact, without its vendor key.
SELECT payment_id, invoice_id, vendor_id, vendor_version,
       strftime(payment_date, '%Y%m%d')::INT AS payment_date_key, payment_date, amount_paid,
       currency, amount_paid_usd, payment_method, days_to_pay, days_late, days_late > 0 AS is_late
FROM versioned_payments
