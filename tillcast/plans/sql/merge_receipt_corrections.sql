WITH winners AS (
    SELECT * FROM receipt_corrections
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, 'original' AS origin FROM receipts ANTI JOIN winners USING (id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, voided), if(id IN (SELECT id FROM receipts), 'updated', 'inserted')
FROM winners
WHERE NOT voided
