-- uses: feed_words
SELECT minute_start, word, occurrences,
       sum(occurrences) OVER (PARTITION BY word) * sum(occurrences) OVER (PARTITION BY minute_start)
           / sum(occurrences) OVER () AS expected,
       occurrences / expected AS lift
FROM (
    SELECT date_trunc('minute', received_at) AS minute_start, word, count(*) AS occurrences FROM feed_words GROUP BY ALL
)
QUALIFY word <> '' AND occurrences >= 10 AND lift >= 5
