-- The verdict on each delivered invoice file.
WITH lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY source_file) AS is_header,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){9}') AS well_formed
    FROM invoice_file_lines
), header AS (
    SELECT array_to_string(names, ',') FROM extract_columns WHERE table_name = 'raw_invoices'
)
SELECT source_file, bool_or(is_header AND line_text = (SELECT * FROM header)) AS header_ok,
       count(*) - 1 AS record_count,
       count(*) FILTER (NOT is_header AND NOT well_formed) AS bad_records,
       min(line_no) FILTER (NOT is_header AND NOT well_formed) AS first_bad_line,
       CASE WHEN arg_min(line_text, line_no) <> (SELECT * FROM header) THEN 'BAD_HEADER'
            WHEN bad_records > 0 THEN 'BAD_RECORD'
            WHEN record_count = 0 THEN 'EMPTY' ELSE 'ACCEPTED' END AS verdict
FROM lines
GROUP BY source_file
