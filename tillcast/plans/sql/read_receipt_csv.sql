-- uses: loaded_receipts
SELECT * EXCLUDE (feed, line, bad_columns), len(bad_columns)::INT AS bad_fields
FROM loaded_receipts
