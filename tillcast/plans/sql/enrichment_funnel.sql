-- uses: placed_receipts, placed_weather
WITH pairs AS (
    SELECT avg_tmpr_c FROM placed_receipts JOIN placed_weather USING (date, cell_lat, cell_lng) WHERE year(date) = 2022
)
SELECT 1 AS stage_no, 'receipts' AS stage, count(*) AS row_count FROM receipts
UNION ALL SELECT 2, 'receipts_2022', count(*) FROM receipts WHERE year(date_time) = 2022
UNION ALL SELECT 3, 'weather', count(*) FROM weather
UNION ALL SELECT 4, 'weather_2022', count(*) FROM weather WHERE starts_with(wthr_date::VARCHAR, '2022')
UNION ALL SELECT 5, 'joined', count(*) FROM pairs
UNION ALL SELECT 6, 'above_zero', count(*) FROM pairs WHERE avg_tmpr_c > 0
UNION ALL SELECT 7, 'promo', count(*) FROM pairs WHERE avg_tmpr_c > 25
