-- Current rows, reversed ranges, overlaps and gaps of the hand-kept vendor dimension.
WITH ranges AS (
    SELECT vendor_id, vendor_key, is_current,
           effective_start_date AS first_day, effective_end_date AS last_day
    FROM legacy_vendor_versions
), inspected AS (
    SELECT *,
           lead(first_day) OVER (PARTITION BY vendor_id ORDER BY first_day, vendor_key) AS next_day,
           (SELECT count(*) FROM ranges b
            WHERE b.vendor_id = a.vendor_id AND b.vendor_key > a.vendor_key
              AND b.first_day <= a.last_day AND a.first_day <= b.last_day) AS overlapped
    FROM ranges a
)
SELECT vendor_id, count(*) AS version_count, count(*) FILTER (is_current) AS current_versions,
       count(*) FILTER (last_day < first_day) AS reversed_ranges,
       sum(overlapped)::BIGINT AS overlapping_pairs,
       count(*) FILTER (next_day <> last_day + 1) AS broken_links,
       if(current_versions = 1 AND reversed_ranges + overlapping_pairs + broken_links = 0,
          'PASS', 'FAIL') AS result
FROM inspected
GROUP BY vendor_id
