-- uses: placed_weather
WITH original AS (SELECT wthr_date, lat, lng, max(avg_tmpr_c) AS high, true AS known FROM placed_weather GROUP BY ALL),
weather AS (SELECT * FROM weather_revisions),
winners AS (
    SELECT * FROM (${placed_weather})
    QUALIFY row_number() OVER (PARTITION BY wthr_date, lat, lng ORDER BY issued_at DESC, revision_id DESC) = 1
)
SELECT wthr_date, lat, lng, if(revision_id IS NULL, high, avg_tmpr_c) AS avg_tmpr_c, revision_id,
       CASE WHEN revision_id IS NULL THEN 'original' WHEN known THEN 'updated' ELSE 'inserted' END AS origin
FROM original
FULL JOIN winners USING (wthr_date, lat, lng)
