WITH days AS (
    SELECT restaurant_franchise_id, date_time::DATE AS date, count(DISTINCT receipt_id) AS orders
    FROM receipts
    WHERE year(date_time) = 2022 AND restaurant_franchise_id IS NOT NULL AND receipt_id IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, median(orders) OVER (PARTITION BY restaurant_franchise_id, isodow(date)) AS median_orders FROM days
)
SELECT *,
       median(abs(orders - median_orders)) OVER (PARTITION BY restaurant_franchise_id, isodow(date))
           AS median_deviation,
       (orders - median_orders) / greatest(median_deviation, 1) AS score
FROM centred
QUALIFY abs(score) > 4
