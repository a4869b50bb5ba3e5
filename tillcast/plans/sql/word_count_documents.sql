WITH lines AS (
    SELECT unnest(regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n')) AS line
    FROM documents
    WHERE text <> ''
), words AS (
    SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM lines WHERE NOT regexp_full_match(line, ' +')
)
SELECT word, count(*) AS occurrences FROM words GROUP BY word
