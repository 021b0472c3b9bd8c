-- Every row of the six extracts as a list of its values.
SELECT 'raw_gl_accounts' AS table_name, [*COLUMNS(*)] AS cells FROM raw_gl_accounts
UNION ALL SELECT 'raw_vendors', [*COLUMNS(*)] FROM raw_vendors
UNION ALL SELECT 'raw_vendors_update', [*COLUMNS(*)] FROM raw_vendors_update
UNION ALL SELECT 'raw_purchase_orders', [*COLUMNS(*)] FROM raw_purchase_orders
UNION ALL SELECT 'raw_invoices', [*COLUMNS(*)] FROM raw_invoices
UNION ALL SELECT 'raw_payments', [*COLUMNS(*)] FROM raw_payments
