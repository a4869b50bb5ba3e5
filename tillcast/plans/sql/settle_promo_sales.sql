-- uses: merge_receipt_corrections, upsert_weather_revisions
WITH deduplicated AS (
    WITH receipts AS (SELECT * EXCLUDE (origin) FROM merge_receipt_corrections) FROM (${dedupe_receipts})
), repaired AS (
    WITH receipts AS (SELECT * EXCLUDE (copies) FROM deduplicated) FROM (${repair_receipt_positions})
), sales AS (
    WITH receipts AS (FROM repaired WHERE year(date_time) = 2022) FROM (${placed_receipts})
), highs AS (
    WITH weather AS (SELECT wthr_date, lat, lng, avg_tmpr_c FROM upsert_weather_revisions) FROM (${daily_highs})
)
SELECT id, receipt_id, restaurant_franchise_id, date, cell_lat AS lat, cell_lng AS lng, net_cost AS real_total_cost,
       order_size, high AS avg_tmpr_c, coalesce(high > 25, false) AS promo_cold_drinks
FROM sales LEFT JOIN highs USING (date, cell_lat, cell_lng)
