-- The typed values of the loaded receipt lines, and the names of their bad fields.
-- uses: judged_lines
SELECT feed, file_name, line_no, line,
       if(regexp_full_match(texts[1], '-?\d+'), try_cast(texts[1] AS BIGINT), NULL) AS id,
       if(regexp_full_match(texts[2], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND texts[2] >= '0001',
          try_cast(texts[2] AS TIMESTAMP), NULL) AS date_time,
       texts[3] AS franchise_id,
       texts[4] AS franchise_name,
       texts[5] AS restaurant_franchise_id,
       texts[6] AS country,
       texts[7] AS city,
       if(regexp_full_match(texts[8], '-?\d+(\.\d+)?'), try_cast(texts[8] AS DOUBLE), NULL) AS lat,
       if(regexp_full_match(texts[9], '-?\d+(\.\d+)?'), try_cast(texts[9] AS DOUBLE), NULL) AS lng,
       texts[10] AS receipt_id,
       if(regexp_full_match(texts[11], '-?\d+(\.\d+)?'), try_cast(texts[11] AS DOUBLE), NULL) AS total_cost,
       if(regexp_full_match(texts[12], '-?\d+(\.\d+)?'), try_cast(texts[12] AS DOUBLE), NULL) AS discount,
       if(regexp_full_match(texts[13], '-?\d+'), try_cast(texts[13] AS INT), NULL) AS items_count,
       list_filter([
           if(texts[1] IS NOT NULL AND id IS NULL, 'id', NULL),
           if(texts[2] IS NOT NULL AND date_time IS NULL, 'date_time', NULL),
           if(texts[8] IS NOT NULL AND lat IS NULL, 'lat', NULL),
           if(texts[9] IS NOT NULL AND lng IS NULL, 'lng', NULL),
           if(texts[11] IS NOT NULL AND total_cost IS NULL, 'total_cost', NULL),
           if(texts[12] IS NOT NULL AND discount IS NULL, 'discount', NULL),
           if(texts[13] IS NOT NULL AND items_count IS NULL, 'items_count', NULL)
       ], lambda name: name IS NOT NULL) AS bad_columns
FROM judged_lines
WHERE feed = 'receipts' AND outcome = 'loaded'
