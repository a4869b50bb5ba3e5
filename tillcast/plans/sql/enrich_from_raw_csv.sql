-- uses: read_receipt_csv, read_weather_csv
WITH receipts AS (SELECT * EXCLUDE (file_name, line_no, bad_fields) FROM read_receipt_csv),
     weather AS (SELECT wthr_date, lat, lng, avg_tmpr_c FROM read_weather_csv)
SELECT * FROM (${enrich_receipts_batch})
