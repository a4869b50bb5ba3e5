-- uses: placed_receipts, placed_weather
WITH precisions AS (SELECT unnest([1, 2, 3, 4]) AS decimals, unnest([10, 100, 1000, 10000]) AS steps),
sales AS (
    SELECT steps, date, round(lat::DECIMAL(28, 9) * steps) AS north, round(lng::DECIMAL(28, 9) * steps) AS east
    FROM (SELECT *, unnest([10, 100, 1000, 10000]) AS steps FROM placed_receipts WHERE year(date) = 2022)
), readings AS (
    SELECT steps, date, round(lat::DECIMAL(28, 9) * steps) AS north, round(lng::DECIMAL(28, 9) * steps) AS east,
           count(*) AS matches
    FROM (SELECT *, unnest([10, 100, 1000, 10000]) AS steps FROM placed_weather)
    GROUP BY ALL
)
SELECT decimals, count(date) AS receipt_rows, count(matches) AS matched_receipts,
       count(*) FILTER (matches > 1) AS multiplied_receipts, coalesce(sum(matches), 0)::BIGINT AS joined_rows,
       matched_receipts / nullif(receipt_rows, 0) AS match_rate
FROM precisions
LEFT JOIN (SELECT * FROM sales LEFT JOIN readings USING (steps, date, north, east)) USING (steps)
GROUP BY decimals
