SELECT transaction_id, account_id, amount, channel, status, transaction_timestamp
FROM booked WHERE abs(amount) > 10000
