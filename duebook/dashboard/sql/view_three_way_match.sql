-- Billed orders with the vendor as it was on the order date, classed without rounding.
SELECT po_id, vendor_id, vendor_name, category, region, po_date, po_status, po_amount,
       po_amount_usd, currency, goods_receipt_date, invoice_count, total_invoiced,
       total_invoiced_usd, invoice_ids, variance_amount, pct_variance,
       if(goods_receipt_date IS NULL, 'No goods receipt', 'Received') AS receipt_status,
       if(po_amount = 0, 'Cannot assess', if(is_exception, 'Exception - Review', 'Matched'))
           AS match_status,
       exception_type
FROM billed_orders
