-- uses: daily_highs, upsert_weather_revisions, receipts_per_place_day
WITH weather AS (SELECT wthr_date, lat, lng, avg_tmpr_c FROM upsert_weather_revisions),
compared AS (
    SELECT date, cell_lat, cell_lng, o.high AS old_tmpr_c, n.high AS new_tmpr_c
    FROM daily_highs o
    FULL JOIN (${daily_highs}) n USING (date, cell_lat, cell_lng)
)
SELECT date, cell_lat AS lat, cell_lng AS lng, old_tmpr_c, new_tmpr_c,
       coalesce(new_tmpr_c > 25, false) AS promo_cold_drinks, coalesce(taken, 0) AS receipt_rows
FROM compared
LEFT JOIN receipts_per_place_day USING (date, cell_lat, cell_lng)
WHERE year(date) = 2022 AND promo_cold_drinks <> coalesce(old_tmpr_c > 25, false)
