-- The number of receipts in each cell on each date.
-- uses: placed_receipts
SELECT date, cell_lat, cell_lng, count(*) AS taken
FROM placed_receipts
GROUP BY ALL
