-- The first valid row of each account id.
SELECT * EXCLUDE (cells, reason) FROM assessed_accounts
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY cells) = 1
