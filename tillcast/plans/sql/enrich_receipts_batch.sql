-- uses: matched_rows
SELECT id, date_time,
       nullif(franchise_id, '') AS franchise_id,
       nullif(franchise_name, '') AS franchise_name,
       nullif(m.restaurant_franchise_id, '') AS restaurant_franchise_id,
       nullif(country, '') AS country,
       nullif(city, '') AS city,
       cell_lat AS lat, cell_lng AS lng,
       nullif(receipt_id, '') AS receipt_id,
       total_cost, discount, items_count, m.date, wthr_date, avg_tmpr_c,
       net_cost AS real_total_cost, order_size, "Erroneous", "Tiny", "Small", "Medium", "Large",
       CASE WHEN "Large" > 0 THEN 'Large'
            WHEN "Medium" > 0 THEN 'Medium'
            WHEN "Small" > 0 THEN 'Small'
            WHEN "Tiny" > 0 THEN 'Tiny'
            WHEN "Tiny" = 0 THEN 'Erroneous' END AS most_popular_order_type
FROM matched_rows m
LEFT JOIN (
    SELECT restaurant_franchise_id, date,
           count(nullif(receipt_id, '')) FILTER (order_size = 'Erroneous') AS "Erroneous",
           count(nullif(receipt_id, '')) FILTER (order_size = 'Tiny') AS "Tiny",
           count(nullif(receipt_id, '')) FILTER (order_size = 'Small') AS "Small",
           count(nullif(receipt_id, '')) FILTER (order_size = 'Medium') AS "Medium",
           count(nullif(receipt_id, '')) FILTER (order_size = 'Large') AS "Large"
    FROM matched_rows
    WHERE restaurant_franchise_id <> ''
    GROUP BY ALL
) USING (restaurant_franchise_id, date)
