-- uses: restaurant_days
SELECT restaurant_franchise_id,
       count(*) FILTER (max_tmpr_c > 25) AS promo_days,
       count(*) FILTER (max_tmpr_c <= 25) AS other_days,
       avg(orders) FILTER (max_tmpr_c > 25) AS promo_orders_per_day,
       avg(orders) FILTER (max_tmpr_c <= 25) AS other_orders_per_day,
       promo_orders_per_day / nullif(other_orders_per_day, 0) AS order_ratio
FROM restaurant_days
GROUP BY restaurant_franchise_id
