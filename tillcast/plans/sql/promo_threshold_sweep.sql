-- uses: matched_rows
SELECT threshold::INT AS threshold, count(date) AS promo_rows,
       count(date) / (SELECT nullif(count(*), 0) FROM matched_rows) AS promo_share,
       count(DISTINCT (restaurant_franchise_id, date)) FILTER (restaurant_franchise_id IS NOT NULL) AS restaurant_days,
       coalesce(sum(net_cost), 0) AS net_revenue
FROM generate_series(15, 35) AS thresholds(threshold)
LEFT JOIN matched_rows ON avg_tmpr_c > threshold
GROUP BY threshold
