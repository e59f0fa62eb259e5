SELECT transaction_date,
    count(*) FILTER (NOT is_late) AS first_count,
    (sum(money) FILTER (NOT is_late))::DECIMAL(22, 2) AS first_value,
    count(*) AS final_count,
    sum(money)::DECIMAL(22, 2) AS final_value,
    count(DISTINCT feed_date) FILTER (is_late) AS restatements,
    max(feed_date) FILTER (is_late) AS last_restated
FROM (
    SELECT feed_date, money, moment::DATE AS transaction_date, feed_date - moment::DATE > 1 AS is_late
    FROM feed WHERE reject_reason = '' AND moment IS NOT NULL)
GROUP BY transaction_date
