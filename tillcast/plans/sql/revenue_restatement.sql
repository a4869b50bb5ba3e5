-- uses: placed_receipts, merge_receipt_corrections
WITH receipts AS (SELECT * EXCLUDE (origin) FROM merge_receipt_corrections),
stages AS (
    SELECT 'exported' AS stage, country, date_time, net_cost FROM placed_receipts
    UNION ALL
    SELECT 'corrected', country, date_time, total_cost - total_cost * discount FROM receipts
    UNION ALL
    SELECT 'final', country, date_time, total_cost - total_cost * discount FROM (${dedupe_receipts})
), months AS (
    SELECT country, date_trunc('month', date_time)::DATE AS month_start,
           count(*) FILTER (stage = 'exported') AS exported_rows,
           count(*) FILTER (stage = 'final') AS final_rows,
           coalesce(sum(cents) FILTER (stage = 'exported'), 0) AS exported,
           coalesce(sum(cents) FILTER (stage = 'corrected'), 0) AS corrected,
           coalesce(sum(cents) FILTER (stage = 'final'), 0) AS final
    FROM (SELECT *, floor(net_cost * 100 + 0.5) AS cents FROM stages)
    GROUP BY ALL
)
SELECT country, month_start, exported_rows, final_rows, exported / 100 AS exported_revenue,
       (corrected - exported) / 100 AS correction_effect, (final - corrected) / 100 AS repeat_effect,
       final / 100 AS final_revenue
FROM months
