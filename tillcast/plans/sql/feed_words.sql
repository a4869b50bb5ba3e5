-- One row for each word of each line of the text feed.
SELECT line_id, received_at, sent_at, unnest(string_split(rtrim(line, ' '), ' ')) AS word
FROM text_lines
WHERE NOT regexp_full_match(line, ' +')
