-- uses: judged_lines, loaded_receipts
SELECT file_name, line_no, texts[2] AS raw_text, strftime(date_time, '%Y-%m-%d') AS date_text, date_time::DATE AS date
FROM loaded_receipts
JOIN judged_lines USING (feed, file_name, line_no)
