-- uses: daily_highs
SELECT *, lag(date) OVER (PARTITION BY lat, lng ORDER BY date) AS previous_switch
FROM (
    SELECT cell_lat AS lat, cell_lng AS lng, date, high > 25 AS promo_cold_drinks, high AS max_tmpr_c
    FROM daily_highs
    QUALIFY (high > 25) <> lag(high > 25, 1, false) OVER (PARTITION BY cell_lat, cell_lng ORDER BY date)
)
