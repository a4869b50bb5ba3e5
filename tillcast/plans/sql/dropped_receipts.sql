-- uses: placed_receipts, placed_weather
SELECT id, receipt_id, restaurant_franchise_id, date_time, lat, lng, total_cost,
       CASE WHEN date_time IS NULL THEN 'no_time'
            WHEN year(date_time) <> 2022 THEN 'other_year'
            WHEN lat IS NULL OR lng IS NULL THEN 'no_position'
            WHEN weather_rows IS NULL THEN 'no_weather'
            WHEN high IS NULL THEN 'no_temperature'
            WHEN high <= 0 THEN 'too_cold' END AS reason
FROM placed_receipts
LEFT JOIN (
    SELECT date, cell_lat, cell_lng, count(*) AS weather_rows, max(avg_tmpr_c) AS high FROM placed_weather GROUP BY ALL
) USING (date, cell_lat, cell_lng)
WHERE reason IS NOT NULL
