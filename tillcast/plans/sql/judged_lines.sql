-- Every dropped line with its file's header, its outcome, and the texts of the expected columns.
-- uses: dropped_lines
SELECT *,
       CASE WHEN NOT is_data THEN 'skipped'
            WHEN len(missing) + len(doubled) > 0 THEN 'bad_header'
            WHEN len(fields) = len(names) THEN 'loaded'
            ELSE 'field_count' END AS outcome,
       list_transform(expected, lambda name: nullif(fields[list_position(names, name)], '')) AS texts
FROM (
    SELECT *,
           list_filter(expected, lambda name: NOT list_contains(names, name)) AS missing,
           list_filter(expected, lambda name: len(list_filter(names, lambda other: other = name)) > 1) AS doubled
    FROM (
        SELECT l.*, h.fields AS header,
               list_transform(coalesce(h.fields, []), lambda name: lower(name)) AS names,
               l.line_no > 1 AND l.line <> '' AND l.line IS DISTINCT FROM h.line AS is_data
        FROM dropped_lines l
        LEFT JOIN (SELECT * FROM dropped_lines WHERE line_no = 1) h USING (feed, file_name)
    )
)
