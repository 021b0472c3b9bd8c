-- Clean accounts, keyed in order of their ids.
SELECT row_number() OVER (ORDER BY account_id) AS account_key, * FROM clean_accounts
