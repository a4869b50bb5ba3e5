-- uses: placed_receipts
SELECT franchise_id, isodow(date)::INT AS day_of_week, hour(date_time)::INT AS hour_of_day,
       count(receipt_id) FILTER (order_size = 'Erroneous') AS erroneous_orders,
       count(receipt_id) FILTER (order_size = 'Tiny') AS tiny_orders,
       count(receipt_id) FILTER (order_size = 'Small') AS small_orders,
       count(receipt_id) FILTER (order_size = 'Medium') AS medium_orders,
       count(receipt_id) FILTER (order_size = 'Large') AS large_orders,
       count(DISTINCT date) AS trading_days
FROM placed_receipts
WHERE year(date) = 2022
GROUP BY ALL
