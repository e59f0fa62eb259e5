SELECT channel, transaction_date, count(*) AS transaction_count, sum(amount)::DECIMAL(22, 2) AS total_value,
    (sum(count(*)) OVER last_7)::BIGINT AS count_7d, (sum(sum(amount)) OVER last_7)::DECIMAL(22, 2) AS total_7d,
    (sum(count(*)) OVER last_30)::BIGINT AS count_30d, (sum(sum(amount)) OVER last_30)::DECIMAL(22, 2) AS total_30d,
    (sum(sum(amount)) OVER this_month)::DECIMAL(22, 2) AS total_month_to_date
FROM booked GROUP BY channel, month, transaction_date
WINDOW last_7 AS (PARTITION BY channel ORDER BY transaction_date RANGE INTERVAL 6 DAYS PRECEDING),
    last_30 AS (PARTITION BY channel ORDER BY transaction_date RANGE INTERVAL 29 DAYS PRECEDING),
    this_month AS (PARTITION BY channel, month ORDER BY transaction_date)
