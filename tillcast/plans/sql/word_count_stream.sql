-- uses: feed_words
SELECT date_trunc('second', received_at) AS batch_start, word, count(*) AS occurrences
FROM feed_words
GROUP BY ALL
