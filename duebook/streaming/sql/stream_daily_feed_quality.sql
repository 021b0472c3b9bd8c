-- Volume and quality of the feed per day of sending.
SELECT sent_at::DATE AS sent_date, count(*) AS message_count, count(reason) AS invalid_messages,
       count(*) FILTER (reason IS NULL AND po_id IS NULL) AS non_po_messages,
       count(*) FILTER (reason IS NULL AND status = 'Unknown') AS unknown_status_messages,
       coalesce(sum(amount_usd) FILTER (reason IS NULL), 0) AS valid_usd
FROM assessed_invoices
WHERE feed_seq IS NOT NULL
GROUP BY ALL
