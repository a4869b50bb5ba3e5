WITH changes AS (SELECT DISTINCT * FROM receipt_corrections WHERE id IS NOT NULL),
first_changes AS (SELECT id, min(changed_at) AS first_change FROM changes GROUP BY id)
SELECT originals.*, 0 AS version, NULL::BIGINT AS change_id, false AS voided, NULL::TIMESTAMP AS valid_from,
       first_change AS valid_to
FROM (SELECT DISTINCT * FROM receipts) originals LEFT JOIN first_changes USING (id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, voided), (row_number() OVER booked)::INT, change_id, voided, changed_at,
       lead(changed_at) OVER booked
FROM changes
WINDOW booked AS (PARTITION BY id ORDER BY changed_at, change_id)
