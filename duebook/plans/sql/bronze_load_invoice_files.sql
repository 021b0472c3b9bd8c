-- The records of accepted invoice files, without their load time.
WITH records AS (
    SELECT source_file, line_no,
           [nullif(if(prefix(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS f
    FROM invoice_file_lines JOIN bronze_file_acceptance USING (source_file)
    WHERE verdict = 'ACCEPTED'
    QUALIFY line_no > min(line_no) OVER (PARTITION BY source_file)
)
SELECT source_file, line_no AS file_row_number, f[1] AS invoice_id, f[2] AS vendor_id,
       f[3] AS po_id, f[4] AS gl_account_id, f[5] AS invoice_date, f[6] AS due_date,
       f[7] AS amount, f[8] AS currency, f[9] AS status
FROM records
