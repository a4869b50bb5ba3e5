-- uses: feed_words
SELECT word, count(*) AS occurrences, count(DISTINCT line_id) AS line_count,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM feed_words
GROUP BY word
