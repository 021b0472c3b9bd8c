-- The order fact, without its vendor key.
SELECT po_id, vendor_id, vendor_version, strftime(po_date, '%Y%m%d')::INT AS po_date_key, po_date,
       strftime(goods_receipt_date, '%Y%m%d')::INT AS goods_receipt_date_key, goods_receipt_date,
       po_amount, currency, po_amount_usd, po_status,
       goods_receipt_date IS NOT NULL AS is_goods_received
FROM versioned_orders
