-- What each vendor is owed on 2026-10-14, after all messages.
SELECT vendor_id, count(*) AS open_invoices, sum(amount_usd) AS outstanding_usd,
       coalesce(sum(amount_usd) FILTER (due_date < DATE '2026-10-14'), 0) AS overdue_usd,
       min(due_date) AS oldest_due_date
FROM invoice_feed_upsert
WHERE status = 'Unpaid'
GROUP BY ALL
