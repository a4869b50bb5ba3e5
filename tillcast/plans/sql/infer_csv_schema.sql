-- uses: judged_lines
WITH header_fields AS (
    SELECT feed, file_name, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS column_name
    FROM judged_lines
    WHERE line_no = 1
), field_values AS (
    SELECT feed, file_name, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS text
    FROM judged_lines
    WHERE is_data AND len(fields) = len(header)
)
SELECT feed, file_name, field_no, column_name,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(text, '-?\d+') AND try_cast(text AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_full_match(text, '-?\d+') AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '-?\d+(\.\d+)?')) THEN 'double'
            WHEN bool_and(regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                          AND text >= '0001' AND try_cast(text AS TIMESTAMP) IS NOT NULL) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(text) AS value_count
FROM header_fields
LEFT JOIN (SELECT * FROM field_values WHERE text <> '') USING (feed, file_name, field_no)
GROUP BY ALL
