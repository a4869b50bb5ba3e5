-- uses: placed_receipts
WITH homes AS (
    SELECT restaurant_franchise_id, cell_lat AS home_lat, cell_lng AS home_lng
    FROM placed_receipts
    WHERE lat IS NOT NULL AND lng IS NOT NULL AND (lat <> 0 OR lng <> 0)
    GROUP BY restaurant_franchise_id, cell_lat, cell_lng
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY restaurant_franchise_id)
), judged AS (
    SELECT *,
           CASE WHEN home_lat IS NULL OR (cell_lat = home_lat AND cell_lng = home_lng) THEN NULL
                WHEN lat IS NULL OR lng IS NULL THEN 'missing'
                WHEN lat = 0 AND lng = 0 THEN 'zero'
                WHEN cell_lat = home_lng AND cell_lng = home_lat THEN 'swapped'
                ELSE 'drifted' END AS position_fault
    FROM placed_receipts
    LEFT JOIN homes USING (restaurant_franchise_id)
)
SELECT id, date_time, franchise_id, franchise_name, restaurant_franchise_id, country, city,
       if(position_fault IS NULL, lat, home_lat) AS lat, if(position_fault IS NULL, lng, home_lng) AS lng,
       receipt_id, total_cost, discount, items_count, position_fault
FROM judged
