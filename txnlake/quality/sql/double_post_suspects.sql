SELECT transaction_id, lag(transaction_id) OVER posting AS previous_id, account_id, amount,
    epoch_us(transaction_timestamp) - epoch_us(lag(transaction_timestamp) OVER posting) AS gap_micros
FROM booked WHERE amount IS NOT NULL
WINDOW posting AS (
    PARTITION BY account_id, transaction_type, channel, currency, amount
    ORDER BY transaction_timestamp, transaction_id)
QUALIFY gap_micros <= 60000000
