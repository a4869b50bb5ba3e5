-- The true numbers that the vocabulary stream estimates.
-- uses: feed_words
WITH words AS (SELECT DISTINCT date_trunc('minute', received_at) AS minute_start, word FROM feed_words)
SELECT minute_start, line_count,
       (SELECT count(*) FROM words w WHERE w.minute_start = m.minute_start) AS distinct_words,
       (SELECT count(DISTINCT word) FROM words w WHERE w.minute_start <= m.minute_start) AS distinct_words_so_far
FROM (SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS line_count FROM text_lines GROUP BY ALL) m
