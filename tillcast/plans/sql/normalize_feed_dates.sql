-- uses: convert_date_text, judged_lines
WITH packed AS (
    SELECT 'weather' AS feed, wthr_date::VARCHAR AS text FROM weather
    UNION ALL
    SELECT 'weather_csv', texts[1] FROM judged_lines WHERE feed = 'weather' AND outcome = 'loaded'
), converted AS (
    SELECT feed, if(regexp_full_match(text, '\d{8}') AND text >= '0001',
                    strftime(try_strptime(text, '%Y%m%d'), '%Y-%m-%d'), NULL) AS date_text
    FROM packed
    UNION ALL
    SELECT 'receipts', strftime(date_time, '%Y-%m-%d') FROM receipts
    UNION ALL
    SELECT 'receipt_csv', date_text FROM convert_date_text
)
SELECT feed, date_text, count(*) AS row_count FROM converted GROUP BY ALL
