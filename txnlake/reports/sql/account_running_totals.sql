SELECT transaction_id, account_id, transaction_timestamp, amount, row_number() OVER entries AS entry_no,
    (sum(amount) OVER entries)::DECIMAL(22, 2) AS running_total,
    lag(transaction_timestamp) OVER entries AS previous_timestamp
FROM booked WINDOW entries AS (PARTITION BY account_id ORDER BY transaction_timestamp, transaction_id)
