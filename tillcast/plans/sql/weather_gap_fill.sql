-- uses: placed_weather
WITH measured AS (
    SELECT cell_lat, cell_lng, date, date AS measured_on, count(*) AS readings, avg(avg_tmpr_c) AS mean
    FROM placed_weather
    WHERE year(date) = 2022 AND avg_tmpr_c IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT cell_lat, cell_lng, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM measured
    GROUP BY cell_lat, cell_lng
), bracketed AS (
    SELECT *,
           last_value(measured_on IGNORE NULLS) OVER up_to AS day_before,
           last_value(mean IGNORE NULLS) OVER up_to AS mean_before,
           last_value(measured_on IGNORE NULLS) OVER back_to AS day_after,
           last_value(mean IGNORE NULLS) OVER back_to AS mean_after
    FROM calendar
    LEFT JOIN measured USING (cell_lat, cell_lng, date)
    WINDOW up_to AS (PARTITION BY cell_lat, cell_lng ORDER BY date),
           back_to AS (PARTITION BY cell_lat, cell_lng ORDER BY date DESC)
)
SELECT cell_lat AS lat, cell_lng AS lng, date, coalesce(readings, 0) AS readings,
       round(coalesce(
           mean, mean_before + (mean_after - mean_before) * (date - day_before) / (day_after - day_before)
       ), 9) AS avg_tmpr_c
FROM bracketed
