-- uses: judged_lines, loaded_receipts
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (outcome = 'loaded') AS loaded_rows,
       count(*) FILTER (outcome IN ('bad_header', 'field_count')) AS rejected_lines,
       count(*) FILTER (outcome = 'skipped') AS skipped_lines,
       count(*) FILTER (len(bad_columns) > 0) AS rows_with_bad_fields
FROM judged_lines
LEFT JOIN loaded_receipts USING (feed, file_name, line_no)
WHERE feed = 'receipts'
GROUP BY file_name
