-- The typed values of the loaded weather lines, and the names of their bad fields.
-- uses: judged_lines
SELECT feed, file_name, line_no, line,
       if(regexp_full_match(texts[1], '-?\d+'), try_cast(texts[1] AS INT), NULL) AS wthr_date,
       if(regexp_full_match(texts[2], '-?\d+(\.\d+)?'), try_cast(texts[2] AS DOUBLE), NULL) AS lat,
       if(regexp_full_match(texts[3], '-?\d+(\.\d+)?'), try_cast(texts[3] AS DOUBLE), NULL) AS lng,
       if(regexp_full_match(texts[4], '-?\d+(\.\d+)?'), try_cast(texts[4] AS DOUBLE), NULL) AS avg_tmpr_c,
       list_filter([
           if(texts[1] IS NOT NULL AND wthr_date IS NULL, 'wthr_date', NULL),
           if(texts[2] IS NOT NULL AND lat IS NULL, 'lat', NULL),
           if(texts[3] IS NOT NULL AND lng IS NULL, 'lng', NULL),
           if(texts[4] IS NOT NULL AND avg_tmpr_c IS NULL, 'avg_tmpr_c', NULL)
       ], lambda name: name IS NOT NULL) AS bad_columns
FROM judged_lines
WHERE feed = 'weather' AND outcome = 'loaded'
