-- The true numbers behind the estimate of distinct receipts.
SELECT country, month_start, count(*) AS receipt_rows, count(DISTINCT receipt_id) AS distinct_receipts
FROM (SELECT *, date_trunc('month', date_time)::DATE AS month_start FROM receipts WHERE date_time IS NOT NULL)
GROUP BY GROUPING SETS ((country, month_start), (country))
