-- The first valid row of each order id, with its raw cells.
SELECT * EXCLUDE (reason) FROM assessed_orders
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY cells) = 1
