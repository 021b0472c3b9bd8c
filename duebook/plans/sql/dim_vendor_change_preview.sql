-- What merging the second vendor extract would do.
SELECT vendor_id,
       CASE (a.category = b.category AND a.payment_terms = b.payment_terms)
            WHEN true THEN 'UNCHANGED' WHEN false THEN 'CHANGED' ELSE 'NEW' END AS change_type,
       a.category AS category_before, b.category AS category_after,
       a.payment_terms AS terms_before, b.payment_terms AS terms_after,
       CASE change_type WHEN 'NEW' THEN creation_date WHEN 'CHANGED' THEN last_update_date END
           AS new_start_date,
       coalesce(new_start_date > effective_start_date, new_start_date IS NOT NULL) AS will_apply
FROM clean_vendors b LEFT JOIN dim_vendor_initial_load a USING (vendor_id)
WHERE table_name = 'raw_vendors_update'
