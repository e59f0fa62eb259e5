SELECT grouping(month, channel, transaction_type, status)::INT AS rolled_up,
    month, channel, transaction_type, status, count(*) AS transaction_count,
    count(*) FILTER (abs(amount) > 10000) AS high_value_count, count(DISTINCT account_id) AS account_count,
    sum(amount)::DECIMAL(22, 2) AS total_value
FROM booked GROUP BY CUBE (month, channel, transaction_type, status) HAVING count(*) > 0
