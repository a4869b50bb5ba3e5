-- Every pair of a receipt of the year and a weather row above freezing with its date and cell.
-- uses: placed_receipts, placed_weather
SELECT r.*, w.wthr_date, w.avg_tmpr_c, w.lat AS station_lat, w.lng AS station_lng
FROM placed_receipts r
JOIN placed_weather w USING (date, cell_lat, cell_lng)
WHERE year(r.date) = 2022 AND w.avg_tmpr_c > 0
