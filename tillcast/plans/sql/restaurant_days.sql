-- Each restaurant's distinct orders and highest temperature per matched date.
-- uses: matched_rows
SELECT restaurant_franchise_id, date, max(avg_tmpr_c) AS max_tmpr_c, count(DISTINCT receipt_id) AS orders
FROM matched_rows
WHERE restaurant_franchise_id IS NOT NULL
GROUP BY ALL
