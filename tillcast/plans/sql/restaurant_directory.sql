-- uses: placed_receipts
WITH cells AS (
    SELECT restaurant_franchise_id, cell_lat, cell_lng,
           count(*) OVER (PARTITION BY restaurant_franchise_id) AS cells
    FROM placed_receipts
    WHERE lat IS NOT NULL AND lng IS NOT NULL
    GROUP BY restaurant_franchise_id, cell_lat, cell_lng
    QUALIFY row_number() OVER (PARTITION BY restaurant_franchise_id ORDER BY count(*) DESC, cell_lat, cell_lng) = 1
)
SELECT restaurant_franchise_id,
       (SELECT franchise_id FROM placed_receipts r
        WHERE r.restaurant_franchise_id = d.restaurant_franchise_id AND franchise_id IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, franchise_id LIMIT 1) AS franchise_id,
       (SELECT franchise_name FROM placed_receipts r
        WHERE r.restaurant_franchise_id = d.restaurant_franchise_id AND franchise_name IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, franchise_name LIMIT 1) AS franchise_name,
       (SELECT country FROM placed_receipts r
        WHERE r.restaurant_franchise_id = d.restaurant_franchise_id AND country IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, country LIMIT 1) AS country,
       (SELECT city FROM placed_receipts r
        WHERE r.restaurant_franchise_id = d.restaurant_franchise_id AND city IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, city LIMIT 1) AS city,
       cell_lat AS lat, cell_lng AS lng, first_sale, last_sale, coalesce(cells, 0) AS cell_count, receipt_rows
FROM (
    SELECT restaurant_franchise_id, min(date_time) AS first_sale, max(date_time) AS last_sale, count(*) AS receipt_rows
    FROM receipts
    WHERE restaurant_franchise_id IS NOT NULL
    GROUP BY ALL
) d
LEFT JOIN cells USING (restaurant_franchise_id)
