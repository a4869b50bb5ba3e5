-- One mean temperature per day and cell.
-- uses: placed_weather
SELECT wthr_date, cell_lat AS lat, cell_lng AS lng, round(avg(avg_tmpr_c), 9) AS avg_tmpr_c
FROM placed_weather
GROUP BY wthr_date, cell_lat, cell_lng
