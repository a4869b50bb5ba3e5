-- uses: feed_words
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY occurrences DESC, word)::INT AS place,
       word, occurrences
FROM (
    SELECT time_bucket(INTERVAL 10 SECONDS, received_at) - to_seconds(back) AS window_start,
           word, count(*) AS occurrences
    FROM (SELECT *, unnest([0, 10, 20, 30, 40, 50]) AS back FROM feed_words)
    WHERE word <> ''
    GROUP BY ALL
)
QUALIFY place <= 10
