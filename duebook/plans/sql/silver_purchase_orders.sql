-- Clean orders with their flags.
SELECT * EXCLUDE (cells),
       nullif(concat_ws(',',
           if(cells[6] = '', 'NO_GOODS_RECEIPT', NULL),
           if(goods_receipt_date < po_date, 'GR_BEFORE_PO_DATE', NULL),
           if(po_status = 'Unknown', 'UNMAPPED_PO_STATUS', NULL),
           if(po_amount <= 0, 'NON_POSITIVE_AMOUNT', NULL)
       ), '') AS data_quality_flags,
       data_quality_flags IS NOT NULL AS is_dq_flagged
FROM clean_orders
