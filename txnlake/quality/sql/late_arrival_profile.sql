SELECT feed_date, count(*) FILTER (delay IS NULL) AS undated_rows, count(*) FILTER (delay < 0) AS future_rows,
    count(*) FILTER (delay IN (0, 1)) AS on_time_rows, count(*) FILTER (delay > 1) AS late_rows,
    max(delay)::INT AS max_delay_days, count(DISTINCT moment::DATE) FILTER (delay > 1) AS reopened_dates
FROM (SELECT *, feed_date - moment::DATE AS delay FROM feed)
GROUP BY feed_date
