-- The columns of the six extracts, in order.
SELECT * FROM (VALUES
    ('raw_gl_accounts', ['account_id', 'account_name', 'cost_center', 'department']),
    ('raw_vendors', ['vendor_id', 'vendor_name', 'category', 'region', 'payment_terms',
                     'currency', 'creation_date', 'last_update_date']),
    ('raw_vendors_update', ['vendor_id', 'vendor_name', 'category', 'region', 'payment_terms',
                            'currency', 'creation_date', 'last_update_date']),
    ('raw_purchase_orders', ['po_id', 'vendor_id', 'po_date', 'po_amount', 'currency',
                             'goods_receipt_date', 'po_status']),
    ('raw_invoices', ['invoice_id', 'vendor_id', 'po_id', 'gl_account_id', 'invoice_date',
                      'due_date', 'amount', 'currency', 'status']),
    ('raw_payments', ['payment_id', 'invoice_id', 'payment_date', 'amount_paid', 'currency',
                      'payment_method'])
) AS extracts(table_name, names)
