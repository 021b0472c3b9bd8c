-- Each invoice's newest state.
SELECT * EXCLUDE (feed_seq, sent_at), feed_seq AS last_feed_seq,
       CASE WHEN feed_seq IS NULL THEN 'EXTRACT'
            WHEN invoice_id IN (SELECT invoice_id FROM clean_invoices) THEN 'UPDATED'
            ELSE 'INSERTED' END AS origin
FROM (SELECT * FROM clean_invoices UNION ALL BY NAME SELECT * FROM valid_messages)
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY feed_seq DESC NULLS LAST) = 1
