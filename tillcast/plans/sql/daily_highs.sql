-- The highest reading of each cell and date.
-- uses: placed_weather
SELECT date, cell_lat, cell_lng, max(avg_tmpr_c) AS high
FROM placed_weather
WHERE avg_tmpr_c IS NOT NULL
GROUP BY ALL
