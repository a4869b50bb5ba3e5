-- uses: matched_rows
SELECT id, receipt_id, restaurant_franchise_id, date_time, cell_lat AS lat, cell_lng AS lng,
       station_lat, station_lng, avg_tmpr_c
FROM matched_rows
WHERE avg_tmpr_c > 25
