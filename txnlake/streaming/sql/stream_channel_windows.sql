SELECT channel, window_start, count(*) AS row_count, count(*) FILTER (status = 'FAILED') AS failed_count,
    sum(money)::DECIMAL(22, 2) AS total_value
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, moment) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM feed WHERE channel_listed AND feed_date - moment::DATE BETWEEN 0 AND 3)
GROUP BY ALL
