WITH silent AS (
    SELECT channel, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS feed_date
    FROM (
        SELECT unnest(['ATM', 'ONLINE', 'BRANCH', 'MOBILE', 'POS']) AS channel,
            min(feed_date) AS first_day, max(feed_date) AS last_day
        FROM feed_text)
    EXCEPT
    SELECT channel, feed_date FROM feed_text
)
SELECT channel, min(feed_date) AS gap_start, max(feed_date) AS gap_end, count(*)::INT AS gap_days
FROM (SELECT *, feed_date - (row_number() OVER (PARTITION BY channel ORDER BY feed_date))::INT AS run FROM silent)
GROUP BY channel, run
