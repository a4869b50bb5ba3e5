-- uses: restaurant_directory
WITH days AS (
    SELECT restaurant_franchise_id, d.franchise_id, date_time::DATE AS date, count(DISTINCT receipt_id) AS orders
    FROM receipts JOIN restaurant_directory d USING (restaurant_franchise_id)
    WHERE year(date_time) = 2022 AND receipt_id IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT own.restaurant_franchise_id, other.restaurant_franchise_id AS control_id, count(*) AS shared_days,
           round(corr(own.orders, other.orders), 9) AS correlation
    FROM days own JOIN days other USING (franchise_id, date)
    WHERE own.restaurant_franchise_id <> other.restaurant_franchise_id
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY restaurant_franchise_id ORDER BY correlation DESC, control_id) AS place
    FROM pairs
    WHERE shared_days >= 28 AND correlation > 0 AND NOT isnan(correlation)
    QUALIFY place <= 3
)
SELECT restaurant_franchise_id, coalesce(place, 0)::INT AS place, franchise_id, control_id, shared_days, correlation
FROM (SELECT DISTINCT restaurant_franchise_id, franchise_id FROM days)
LEFT JOIN ranked USING (restaurant_franchise_id)
