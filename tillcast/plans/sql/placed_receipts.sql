-- Each receipt with its date, cell, net cost and size.
SELECT *,
       date_time::DATE AS date,
       round(lat::DECIMAL(18, 9), 2)::DOUBLE AS cell_lat,
       round(lng::DECIMAL(18, 9), 2)::DOUBLE AS cell_lng,
       total_cost - total_cost * discount AS net_cost,
       CASE WHEN items_count IS NULL OR items_count <= 0 THEN 'Erroneous'
            WHEN items_count = 1 THEN 'Tiny'
            WHEN items_count <= 3 THEN 'Small'
            WHEN items_count <= 10 THEN 'Medium'
            ELSE 'Large' END AS order_size
FROM receipts
