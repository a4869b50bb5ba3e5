-- uses: placed_receipts
SELECT (3 - bit_count(grouping(country, city, restaurant_franchise_id)))::INT AS depth,
       country, city, restaurant_franchise_id, count(*) AS receipt_rows, sum(total_cost) AS gross_revenue,
       sum(total_cost * discount) AS discount_given, sum(net_cost) AS net_revenue
FROM placed_receipts
WHERE year(date) = 2022
GROUP BY ROLLUP (country, city, restaurant_franchise_id)
