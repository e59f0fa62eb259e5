WITH lists(column_name, known) AS (VALUES
    ('status', ['COMPLETED', 'PENDING', 'FAILED', 'REVERSED']),
    ('channel', ['ATM', 'ONLINE', 'BRANCH', 'MOBILE', 'POS']),
    ('transaction_type', ['DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT']),
    ('currency', ['EUR'])
), cells AS (
    SELECT *, upper(regexp_replace(raw_value, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS repaired
    FROM feed_text UNPIVOT (raw_value FOR column_name IN (status, channel, transaction_type, currency))
)
SELECT column_name, raw_value, count(*) AS occurrences, min(feed_date) AS first_seen,
    max(feed_date) AS last_seen, count(DISTINCT feed_date) AS days_seen,
    max(repaired) FILTER (list_contains(known, repaired)) AS repairs_to
FROM cells JOIN lists USING (column_name)
WHERE NOT list_contains(known, raw_value)
GROUP BY column_name, raw_value
