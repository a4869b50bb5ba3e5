-- uses: placed_weather, suspect_weather_readings
WITH days AS (
    SELECT *, date - lag(date) OVER (PARTITION BY lat, lng ORDER BY date) - 1 AS outage
    FROM (SELECT DISTINCT lat, lng, date, wthr_date FROM placed_weather WHERE avg_tmpr_c IS NOT NULL)
)
SELECT lat, lng, min(date) AS first_date, max(date) AS last_date, count(*) AS reported_days,
       count(*) / (max(date) - min(date) + 1) AS coverage, coalesce(max(outage), 0)::INT AS longest_outage_days,
       count(suspect) AS suspect_days, count(revised) AS revised_days
FROM days
LEFT JOIN (SELECT DISTINCT lat, lng, date, true AS suspect FROM suspect_weather_readings) USING (lat, lng, date)
LEFT JOIN (SELECT DISTINCT lat, lng, wthr_date, true AS revised FROM weather_revisions) USING (lat, lng, wthr_date)
GROUP BY lat, lng
