-- Live orders that no invoice names.
SELECT po_id, vendor_id, vendor_name, po_date, po_status, goods_receipt_date, po_amount_usd,
       if(goods_receipt_date IS NULL, 'Ordered not received', 'Received not invoiced')
           AS commitment_type,
       DATE '2026-08-15' - po_date AS days_open
FROM clean_orders o LEFT JOIN current_vendors USING (vendor_id)
WHERE po_status <> 'Cancelled'
  AND NOT EXISTS (SELECT 1 FROM clean_invoices i WHERE i.po_id = o.po_id)
