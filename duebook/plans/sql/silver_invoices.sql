-- Clean invoices with their flags.
SELECT *,
       nullif(concat_ws(',',
           if(po_id IS NULL, 'NON_PO_SPEND', NULL),
           if(due_date < invoice_date, 'DUE_BEFORE_INVOICE', NULL),
           if(status = 'Unknown', 'UNMAPPED_STATUS', NULL),
           if(amount <= 0, 'NON_POSITIVE_AMOUNT', NULL)
       ), '') AS data_quality_flags,
       data_quality_flags IS NOT NULL AS is_dq_flagged
FROM clean_invoices
