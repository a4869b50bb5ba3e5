-- uses: restaurant_aliases
WITH sales AS (
    SELECT id, receipt_id, date_time, usual_id, try_cast(regexp_extract(receipt_id, '\d+\z') AS BIGINT) AS number
    FROM receipts LEFT JOIN restaurant_aliases USING (restaurant_franchise_id)
), issued AS (
    SELECT if(number IS NULL, receipt_id, regexp_replace(receipt_id, '\d+\z', '')) AS series, number,
           min(usual_id) AS usual_id, min(date_time) AS resumed_at
    FROM sales
    WHERE receipt_id IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT series, lag(number) OVER till + 1 AS first_missing, number - 1 AS last_missing,
           number - first_missing AS missing_receipts,
           coalesce(usual_id, lag(usual_id) OVER till) AS restaurant_franchise_id,
           lag(resumed_at) OVER till AS paused_at, resumed_at
    FROM issued
    WHERE number IS NOT NULL
    WINDOW till AS (PARTITION BY series ORDER BY number)
    QUALIFY missing_receipts > 0
), latest_gaps AS (
    SELECT series, first_missing, date_time <= coalesce(resumed_at, date_time) AS is_within
    FROM (SELECT DISTINCT id, usual_id, date_time FROM sales WHERE receipt_id IS NULL)
    JOIN gaps ON usual_id = restaurant_franchise_id AND paused_at <= date_time
    QUALIFY row_number() OVER (
        PARTITION BY id, usual_id, date_time ORDER BY paused_at DESC, series DESC, first_missing DESC
    ) = 1
), counted AS (
    SELECT series, first_missing, count(*) AS unnumbered FROM latest_gaps WHERE is_within GROUP BY ALL
)
SELECT 'gap' AS finding, gaps.*, least(coalesce(unnumbered, 0), missing_receipts) AS explained_receipts,
       missing_receipts - explained_receipts AS unexplained_receipts
FROM gaps LEFT JOIN counted USING (series, first_missing)
UNION ALL
SELECT 'unreadable', series, NULL, NULL, NULL, usual_id, NULL, resumed_at, NULL, NULL FROM issued WHERE number IS NULL
