-- The account of draining the promotion inbox, without whether each file is gone.
-- uses: enrich_receipts_batch
WITH files AS (
    SELECT 'part-' || dayofyear(date) % 8 || '.csv' AS file_name, count(*) AS output_rows,
           count(*) FILTER (avg_tmpr_c > 25) AS promo_rows
    FROM enrich_receipts_batch
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY file_name) - 1 AS batch_no, * FROM files
