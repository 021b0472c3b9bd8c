-- Each valid feed message once, as read.
SELECT * EXCLUDE (cells, reason) FROM assessed_invoices
WHERE reason IS NULL AND feed_seq IS NOT NULL
