SELECT *, count(*) OVER (PARTITION BY receipt_id) AS copies
FROM receipts
WHERE receipt_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY receipt_id
    ORDER BY id DESC NULLS LAST, date_time DESC NULLS LAST, franchise_id DESC NULLS LAST,
             franchise_name DESC NULLS LAST, restaurant_franchise_id DESC NULLS LAST, country DESC NULLS LAST,
             city DESC NULLS LAST, lat DESC NULLS LAST, lng DESC NULLS LAST, total_cost DESC NULLS LAST,
             discount DESC NULLS LAST, items_count DESC NULLS LAST
) = 1
UNION ALL
SELECT *, count(*) FROM receipts WHERE receipt_id IS NULL GROUP BY ALL
