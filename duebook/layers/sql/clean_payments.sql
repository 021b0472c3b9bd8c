-- The first valid row of each payment id.
SELECT * EXCLUDE (cells, reason) FROM assessed_payments
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY cells) = 1
