SELECT 'status' AS column_name, upper(trim(status, ' ')) AS bad_value, count(*) AS occurrences
FROM feed_text WHERE bad_value NOT IN ('COMPLETED', 'PENDING', 'FAILED', 'REVERSED', 'UNKNOWN_STATUS')
GROUP BY ALL
UNION ALL
SELECT 'channel', upper(trim(channel, ' ')) AS bad_value, count(*)
FROM feed_text WHERE bad_value NOT IN ('ATM', 'ONLINE', 'BRANCH', 'MOBILE', 'POS')
GROUP BY ALL
