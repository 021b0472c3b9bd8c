-- The listed spellings of each labelled column.
SELECT column_name, unnest(spellings) AS label
FROM (VALUES
    ('category', ['Raw Materials', 'IT Services', 'Logistics', 'Office Supplies', 'Consulting']),
    ('region', ['North America', 'EMEA', 'APAC', 'LATAM']),
    ('po_status', ['Open', 'Closed', 'Cancelled', 'Partially Received']),
    ('status', ['Paid', 'Unpaid']),
    ('payment_method', ['ACH', 'Wire Transfer', 'Check', 'Corporate Card'])
) AS listed(column_name, spellings)
