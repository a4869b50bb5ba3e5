-- uses: placed_receipts
WITH months AS (
    SELECT franchise_id, date_trunc('month', date)::DATE AS month_start, count(*) AS receipt_rows,
           count(DISTINCT restaurant_franchise_id) AS restaurants, sum(net_cost) AS net_revenue
    FROM placed_receipts
    WHERE franchise_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.net_revenue AS previous_net_revenue,
       if(p.net_revenue >= 0.01, m.net_revenue / p.net_revenue, NULL) AS revenue_ratio
FROM months m
LEFT JOIN months p ON p.franchise_id = m.franchise_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
