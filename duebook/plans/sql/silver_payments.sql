-- Clean payments with their flags.
SELECT *,
       nullif(concat_ws(',',
           if(payment_method = 'Unknown', 'UNMAPPED_PAYMENT_METHOD', NULL),
           if(amount_paid <= 0, 'NON_POSITIVE_AMOUNT', NULL)
       ), '') AS data_quality_flags,
       data_quality_flags IS NOT NULL AS is_dq_flagged
FROM clean_payments
