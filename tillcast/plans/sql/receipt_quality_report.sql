WITH checked AS (
    SELECT restaurant_franchise_id, r AS whole_row,
           date_time IS NULL AS no_time,
           receipt_id IS NULL AS no_number,
           lat IS NULL OR lng IS NULL OR abs(lat) > 90 OR abs(lng) > 180 OR (lat = 0 AND lng = 0) AS off_map,
           total_cost IS NULL OR total_cost < 0 AS odd_cost,
           discount IS NULL OR discount < 0 OR discount > 1 AS odd_discount,
           items_count IS NULL OR items_count <= 0 AS odd_items
    FROM receipts r
)
SELECT restaurant_franchise_id, count(*) AS receipt_rows,
       count(*) FILTER (no_time) AS missing_time,
       count(*) FILTER (no_number) AS missing_receipt_id,
       count(*) FILTER (off_map) AS bad_position,
       count(*) FILTER (odd_cost) AS bad_cost,
       count(*) FILTER (odd_discount) AS bad_discount,
       count(*) FILTER (odd_items) AS bad_items,
       count(*) FILTER (NOT (no_time OR no_number OR off_map OR odd_cost OR odd_discount OR odd_items)) AS passed_rows,
       count(*) - count(DISTINCT whole_row) AS repeated_rows
FROM checked
GROUP BY restaurant_franchise_id
