-- uses: placed_receipts, daily_highs
SELECT id, receipt_id, r.date,
       if(r.date - h.date <= 7, h.date, NULL) AS weather_date,
       (r.date - weather_date)::INT AS age_days,
       if(weather_date IS NULL, NULL, high) AS avg_tmpr_c,
       coalesce(avg_tmpr_c > 25, false) AS promo_cold_drinks
FROM placed_receipts r
ASOF LEFT JOIN daily_highs h ON r.cell_lat = h.cell_lat AND r.cell_lng = h.cell_lng AND r.date >= h.date
WHERE year(r.date) = 2022
