-- uses: mean_weather
WITH weather AS (SELECT * FROM mean_weather)
SELECT * FROM (${enrich_receipts_batch})
