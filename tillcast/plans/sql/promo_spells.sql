-- uses: daily_highs, receipts_per_place_day
WITH warm AS (
    SELECT *, lag(date) OVER (PARTITION BY cell_lat, cell_lng ORDER BY date) IS DISTINCT FROM date - 1 AS starts
    FROM daily_highs
    LEFT JOIN receipts_per_place_day USING (date, cell_lat, cell_lng)
    WHERE high > 25
)
SELECT cell_lat AS lat, cell_lng AS lng, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS day_count,
       max(high) AS peak_tmpr_c, coalesce(sum(taken), 0)::BIGINT AS receipt_rows
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY cell_lat, cell_lng ORDER BY date) AS spell FROM warm)
GROUP BY cell_lat, cell_lng, spell
