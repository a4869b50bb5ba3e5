-- uses: placed_weather, receipts_per_place_day
SELECT date, cell_lat AS lat, cell_lng AS lng, readings, stations, min_tmpr_c, max_tmpr_c,
       max_tmpr_c > 25 AND min_tmpr_c <= 25 AS promo_conflict,
       coalesce(taken, 0) AS receipt_rows, receipt_rows * (readings - 1) AS surplus_rows
FROM (
    SELECT date, cell_lat, cell_lng, count(*) AS readings, count(DISTINCT (lat, lng)) AS stations,
           min(avg_tmpr_c) AS min_tmpr_c, max(avg_tmpr_c) AS max_tmpr_c
    FROM placed_weather
    WHERE year(date) = 2022 AND avg_tmpr_c > 0
    GROUP BY ALL
)
LEFT JOIN receipts_per_place_day USING (date, cell_lat, cell_lng)
WHERE readings >= 2
