-- What each Bronze table must hold after a verbatim load.
SELECT table_name, count(cells) AS rows_loaded,
       count(DISTINCT [coalesce(cell, '') FOR cell IN cells]) AS distinct_rows,
       coalesce(sum(len([cell FOR cell IN cells IF coalesce(cell, '') = ''])), 0)::BIGINT
           AS null_cells,
       coalesce(sum(list_sum([length(cell) FOR cell IN cells])), 0)::BIGINT AS total_chars,
       0 AS rows_differing, 0 AS rows_without_lineage
FROM extract_columns LEFT JOIN extract_rows USING (table_name)
GROUP BY table_name
