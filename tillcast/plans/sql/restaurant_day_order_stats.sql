-- uses: stream_order_size_stats
SELECT *,
       CASE greatest(erroneous_orders, tiny_orders, small_orders, medium_orders, large_orders)
            WHEN 0 THEN NULL
            WHEN large_orders THEN 'Large'
            WHEN medium_orders THEN 'Medium'
            WHEN small_orders THEN 'Small'
            WHEN tiny_orders THEN 'Tiny'
            ELSE 'Erroneous' END AS most_frequent_order_type
FROM stream_order_size_stats
