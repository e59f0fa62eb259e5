SELECT arrival_seq, transaction_id, account_id, number AS amount, channel, status, moment AS transaction_timestamp,
    row_number() OVER (PARTITION BY account_id ORDER BY arrival_seq) AS account_alert_no
FROM feed WHERE reject_reason = '' AND abs(number) > 10000
