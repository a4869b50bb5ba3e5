-- The totals of the compacted promotion output; its number of files depends on the writer.
-- uses: promo_cold_drinks_stream
SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS row_count,
       count(*) FILTER (promo_cold_drinks) AS promo_rows,
       count(DISTINCT restaurant_franchise_id) AS restaurants, sum(real_total_cost) AS net_cost
FROM promo_cold_drinks_stream
GROUP BY ALL
