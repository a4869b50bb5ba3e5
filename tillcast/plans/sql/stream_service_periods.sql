-- uses: placed_receipts
WITH marked AS (
    SELECT *,
           date_time > lag(date_time) OVER (PARTITION BY restaurant_franchise_id ORDER BY date_time)
               + INTERVAL 30 MINUTES AS after_break
    FROM placed_receipts
    WHERE restaurant_franchise_id IS NOT NULL AND date_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY restaurant_franchise_id ORDER BY date_time) AS breaks
    FROM marked
)
SELECT restaurant_franchise_id, min(date_time) AS first_sale, max(date_time) AS last_sale,
       count(*) AS receipt_rows, sum(net_cost) AS net_revenue
FROM numbered
GROUP BY restaurant_franchise_id, breaks
