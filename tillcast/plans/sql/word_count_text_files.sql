WITH files AS (
    SELECT strftime(received_at, '%Y-%m-%d-%H%M.txt') AS file_name,
           regexp_replace(string_agg(line || chr(10), '' ORDER BY line_id), '\A\x{FEFF}', '') AS content
    FROM text_lines
    GROUP BY ALL
), lines AS (
    SELECT file_name, unnest(regexp_split_to_array(content, '\r\n|\r|\n')[:-2]) AS line FROM files
)
SELECT file_name, word, count(*) AS occurrences
FROM (
    SELECT file_name, unnest(string_split(rtrim(line, ' '), ' ')) AS word
    FROM lines
    WHERE NOT regexp_full_match(line, ' +')
)
GROUP BY ALL
