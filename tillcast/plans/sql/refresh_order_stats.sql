-- uses: stream_order_size_stats, merge_receipt_corrections
WITH receipts AS (SELECT * EXCLUDE (origin) FROM merge_receipt_corrections)
SELECT restaurant_franchise_id, date,
       CASE WHEN o.tiny_orders IS NULL THEN 'insert' WHEN n.tiny_orders IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       n.erroneous_orders, n.tiny_orders, n.small_orders, n.medium_orders, n.large_orders, n.most_popular_order_type
FROM stream_order_size_stats o
FULL JOIN (${stream_order_size_stats}) n USING (restaurant_franchise_id, date)
WHERE [o.erroneous_orders, o.tiny_orders, o.small_orders, o.medium_orders, o.large_orders]
      IS DISTINCT FROM [n.erroneous_orders, n.tiny_orders, n.small_orders, n.medium_orders, n.large_orders]
