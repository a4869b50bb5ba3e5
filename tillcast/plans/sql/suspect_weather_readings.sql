-- uses: placed_weather
SELECT date, lat, lng, avg_tmpr_c,
       count(*) OVER area AS area_readings,
       median(avg_tmpr_c) OVER area AS area_median,
       round(avg_tmpr_c - area_median, 6) AS deviation,
       (avg_tmpr_c > 25) <> (area_median > 25) AS flips_promo
FROM placed_weather
WHERE avg_tmpr_c IS NOT NULL
WINDOW area AS (PARTITION BY date, round(lat), round(lng))
QUALIFY area_readings >= 3 AND abs(deviation) > 8
