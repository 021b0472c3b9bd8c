-- Ids that occur more than once in an extract.
SELECT table_name, trim(cells[1], ' ') AS record_id, count(*) AS occurrences,
       count(DISTINCT [coalesce(cell, '') FOR cell IN cells]) AS distinct_rows,
       if(distinct_rows = 1, 'DOUBLE_LOAD', 'CONFLICT') AS kind
FROM extract_rows
WHERE record_id <> ''
GROUP BY 1, 2
HAVING occurrences > 1
