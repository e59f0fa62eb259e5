WITH sizes AS (
    SELECT sent.channel, date_trunc('month', sent.feed_date)::DATE AS month, abs(money) AS size
    FROM raw_transactions sent JOIN feed USING (arrival_seq)
    UNION ALL
    SELECT channel, NULL, abs(amount) FROM booked
), shares AS (
    SELECT channel, month, count(*) AS n, unnest(range(5)) AS band, (1 + unnest([
        count(*) FILTER (size <= 10), count(*) FILTER (size > 10 AND size <= 100),
        count(*) FILTER (size > 100 AND size <= 1000), count(*) FILTER (size > 1000 AND size <= 10000),
        count(*) FILTER (size > 10000)])) / (n + 5) AS portion
    FROM sizes WHERE size IS NOT NULL GROUP BY channel, month
)
SELECT channel, f.month, f.n AS feed_rows, b.n AS booked_rows,
    sum((f.portion - b.portion) * ln(f.portion / b.portion)) AS drift
FROM shares f JOIN shares b USING (channel, band)
WHERE f.month IS NOT NULL AND b.month IS NULL
GROUP BY ALL
