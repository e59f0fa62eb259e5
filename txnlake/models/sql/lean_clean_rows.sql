SELECT arrival_seq, transaction_id, account_id, transaction_type, channel, number AS amount, currency, status,
    moment AS transaction_timestamp
FROM lean_survivors WHERE kept
