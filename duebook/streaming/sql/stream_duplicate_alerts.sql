-- Suspected pairs in which at least one sighting came from the feed alone.
WITH sightings AS (
    SELECT invoice_id, vendor_id, amount, invoice_date, bool_and(feed_seq IS NOT NULL) AS is_new
    FROM (SELECT * FROM clean_invoices UNION ALL BY NAME SELECT * FROM valid_messages)
    GROUP BY ALL
)
SELECT lo.invoice_id AS invoice_1, hi.invoice_id AS invoice_2, vendor_id, amount,
       lo.invoice_date AS invoice_1_date, hi.invoice_date AS invoice_2_date,
       abs(lo.invoice_date - hi.invoice_date) AS days_apart
FROM sightings lo JOIN sightings hi USING (vendor_id, amount)
WHERE invoice_1 < invoice_2 AND days_apart <= 3 AND (lo.is_new OR hi.is_new)
