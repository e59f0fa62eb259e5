SELECT transaction_id, count(*) AS occurrences
FROM feed_text WHERE transaction_id IS NOT NULL GROUP BY ALL HAVING occurrences > 1
