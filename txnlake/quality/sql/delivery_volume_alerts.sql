SELECT *, CASE
    WHEN expected_rows IS NULL THEN 'unknown'
    WHEN abs(row_count - expected_rows) <= 3 * sqrt(expected_rows + 1) THEN 'normal'
    WHEN row_count * 2 < expected_rows THEN 'short'
    WHEN row_count > expected_rows * 2 THEN 'flooded'
    ELSE 'normal' END AS verdict
FROM (
    SELECT *, CASE WHEN count(*) OVER earlier >= 2 THEN median(row_count) OVER earlier END AS expected_rows
    FROM (
        SELECT feed_date, listed AS channel, count(*) FILTER (channel = listed) AS row_count
        FROM raw_transactions, unnest(['ATM', 'ONLINE', 'BRANCH', 'MOBILE', 'POS']) AS channels(listed)
        GROUP BY feed_date, listed)
    WINDOW earlier AS (
        PARTITION BY channel, isodow(feed_date) ORDER BY feed_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING))
