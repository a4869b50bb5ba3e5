-- uses: judged_lines
SELECT feed, file_name,
       CASE WHEN len(missing) + len(doubled) > 0 THEN 'unusable'
            WHEN names = expected THEN 'exact'
            ELSE 'by_name' END AS status,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(doubled, ','), '') AS doubled_columns,
       len(list_filter(names, lambda name: NOT list_contains(expected, name)))::INT AS extra_fields,
       line_count
FROM (SELECT feed, file_name, names, expected, missing, doubled, count(*) AS line_count FROM judged_lines GROUP BY ALL)
