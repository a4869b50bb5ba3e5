-- uses: enrich_receipts_batch, upsert_weather_revisions
WITH weather AS (SELECT wthr_date, lat, lng, avg_tmpr_c FROM upsert_weather_revisions)
SELECT * FROM enrich_receipts_batch WHERE month(date) <> 7
UNION ALL
SELECT * FROM (${enrich_receipts_batch}) WHERE month(date) = 7
