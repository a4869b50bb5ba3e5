-- uses: feed_words
SELECT date_trunc('second', sent_at) AS window_start, word, count(*) AS occurrences
FROM feed_words
WHERE received_at <= sent_at + INTERVAL 10 SECONDS
GROUP BY ALL
