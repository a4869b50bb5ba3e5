-- uses: placed_receipts
WITH days AS (
    SELECT restaurant_franchise_id, date, count(receipt_id) AS orders, sum(net_cost) AS net_revenue
    FROM placed_receipts
    GROUP BY ALL
)
SELECT d.*, sum(w.orders)::BIGINT AS orders_7d, sum(w.net_revenue) AS net_revenue_7d, count(*)::INT AS trading_days_7d
FROM days d
JOIN days w ON w.restaurant_franchise_id = d.restaurant_franchise_id AND w.date BETWEEN d.date - 6 AND d.date
GROUP BY ALL
