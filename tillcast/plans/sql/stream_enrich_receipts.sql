-- uses: matched_rows
SELECT id, receipt_id, restaurant_franchise_id, date, cell_lat AS lat, cell_lng AS lng, avg_tmpr_c,
       net_cost AS real_total_cost, order_size, avg_tmpr_c > 25 AS promo_cold_drinks
FROM matched_rows
