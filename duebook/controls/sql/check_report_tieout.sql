-- Eight figures of the standard reports against the facts.
WITH figures(check_name, shown, implied) AS (VALUES
    ('aging_count', (SELECT sum(invoice_count)::BIGINT FROM ap_aging_buckets),
        (SELECT count(*) FROM clean_invoices WHERE status = 'Unpaid')),
    ('aging_usd', (SELECT sum(outstanding_usd) FROM ap_aging_buckets),
        (SELECT sum(amount_usd) FROM clean_invoices WHERE status = 'Unpaid')),
    ('spend_usd', (SELECT sum(total_spend_usd) FROM vendor_spend_concentration),
        (SELECT sum(amount_usd) FROM clean_invoices)),
    ('spend_last_rank', (SELECT max(spend_rank) FROM vendor_spend_concentration),
        (SELECT count(DISTINCT vendor_id) FROM clean_invoices)),
    ('dpo_payments', (SELECT sum(invoices_paid)::BIGINT FROM dpo_by_vendor),
        (SELECT count(*) FROM clean_payments JOIN clean_invoices USING (invoice_id))),
    ('pairs_once', (SELECT count(*) FROM duplicate_invoice_pairs),
        (SELECT count(DISTINCT list_sort([invoice_1, invoice_2])) FROM duplicate_invoice_pairs)),
    ('match_exceptions',
        (SELECT count(*) FROM three_way_match WHERE exception_type LIKE '%billed%'),
        (SELECT count(*) FROM three_way_match WHERE match_status = 'Exception - Review')),
    ('history_no_fanout', (SELECT count(*) FROM vendor_history_at_invoice),
        (SELECT count(DISTINCT invoice_id) FROM vendor_history_at_invoice))
)
SELECT check_name, coalesce(shown, 0)::DECIMAL(25, 2) AS reported,
       coalesce(implied, 0)::DECIMAL(25, 2) AS expected,
       if(reported = expected, 'PASS', 'FAIL') AS result
FROM figures
