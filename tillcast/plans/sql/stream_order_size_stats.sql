-- uses: matched_rows
SELECT restaurant_franchise_id, date,
       count(receipt_id) FILTER (order_size = 'Erroneous') AS erroneous_orders,
       count(receipt_id) FILTER (order_size = 'Tiny') AS tiny_orders,
       count(receipt_id) FILTER (order_size = 'Small') AS small_orders,
       count(receipt_id) FILTER (order_size = 'Medium') AS medium_orders,
       count(receipt_id) FILTER (order_size = 'Large') AS large_orders,
       CASE WHEN large_orders > 0 THEN 'Large'
            WHEN medium_orders > 0 THEN 'Medium'
            WHEN small_orders > 0 THEN 'Small'
            WHEN tiny_orders > 0 THEN 'Tiny'
            ELSE 'Erroneous' END AS most_popular_order_type
FROM matched_rows
WHERE restaurant_franchise_id IS NOT NULL
GROUP BY restaurant_franchise_id, date
