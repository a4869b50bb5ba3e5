-- uses: judged_lines, loaded_receipts, loaded_weather
SELECT feed, file_name, line_no, outcome AS reason, NULL::VARCHAR AS column_name, line
FROM judged_lines
WHERE outcome IN ('bad_header', 'field_count')
UNION ALL
SELECT feed, file_name, line_no, 'bad_value', bad_columns[1], line FROM loaded_receipts WHERE len(bad_columns) > 0
UNION ALL
SELECT feed, file_name, line_no, 'bad_value', bad_columns[1], line FROM loaded_weather WHERE len(bad_columns) > 0
