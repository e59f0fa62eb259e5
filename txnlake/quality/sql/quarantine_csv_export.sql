SELECT arrival_seq, transaction_id, account_id, transaction_type, channel, number AS amount, currency, status,
    transaction_timestamp, reject_reason
FROM feed WHERE reject_reason <> ''
