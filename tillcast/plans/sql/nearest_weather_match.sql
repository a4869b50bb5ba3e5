-- uses: placed_receipts, placed_weather
WITH sales AS (SELECT id, receipt_id, date, lat, lng FROM placed_receipts WHERE year(date) = 2022),
distances AS (
    SELECT s.*, w.lat AS station_lat, w.lng AS station_lng,
           round(2 * 6371000 * asin(sqrt(least(1,
               sin(radians(w.lat - s.lat) / 2) ^ 2
               + cos(radians(s.lat)) * cos(radians(w.lat)) * sin(radians(w.lng - s.lng) / 2) ^ 2
           ))))::INT AS distance_m,
           avg_tmpr_c
    FROM (SELECT DISTINCT date, lat, lng FROM sales WHERE abs(lat) <= 90 AND abs(lng) <= 180) s
    JOIN placed_weather w USING (date)
    WHERE avg_tmpr_c IS NOT NULL AND abs(w.lat) <= 90 AND abs(w.lng) <= 180
), nearest AS (
    SELECT * FROM distances
    WHERE distance_m <= 10000
    QUALIFY row_number() OVER (
        PARTITION BY date, lat, lng ORDER BY distance_m, station_lat, station_lng, avg_tmpr_c
    ) = 1
)
SELECT * FROM sales LEFT JOIN nearest USING (date, lat, lng)
