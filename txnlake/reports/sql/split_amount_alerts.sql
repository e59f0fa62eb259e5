SELECT transaction_id, account_id, transaction_timestamp, count(*) OVER span AS window_count,
    (sum(amount) OVER span)::DECIMAL(22, 2) AS window_total
FROM booked WHERE transaction_type = 'DEPOSIT' AND amount > 0 AND amount <= 10000
WINDOW span AS (PARTITION BY account_id ORDER BY epoch_us(transaction_timestamp) RANGE 86399999999 PRECEDING)
QUALIFY window_total > 10000
