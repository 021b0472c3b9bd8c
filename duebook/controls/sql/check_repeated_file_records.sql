-- Invoice ids that an accepted file holds more than once.
SELECT f.source_file, trim(invoice_id, ' ') AS invoice_id, count(*) AS occurrences,
       min(line_no) AS first_file_line, max(line_no) AS last_file_line,
       count(DISTINCT line_text) = 1 AS identical
FROM bronze_load_invoice_files f
JOIN invoice_file_lines l ON l.source_file = f.source_file AND line_no = file_row_number
WHERE trim(f.invoice_id, ' ') <> ''
GROUP BY 1, 2
HAVING occurrences > 1
