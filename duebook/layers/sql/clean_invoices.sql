-- The first valid row of each invoice id in the extract.
SELECT * EXCLUDE (cells, reason, feed_seq, sent_at) FROM assessed_invoices
WHERE reason IS NULL AND feed_seq IS NULL
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY cells) = 1
