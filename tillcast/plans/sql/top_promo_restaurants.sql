-- uses: matched_rows
SELECT country, city,
       row_number() OVER (PARTITION BY country, city ORDER BY promo_orders DESC, restaurant_franchise_id)::INT
           AS place,
       restaurant_franchise_id, promo_orders, promo_days
FROM (
    SELECT country, city, restaurant_franchise_id,
           count(DISTINCT receipt_id) AS promo_orders, count(DISTINCT date) AS promo_days
    FROM matched_rows
    WHERE avg_tmpr_c > 25 AND country || city || restaurant_franchise_id || receipt_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
