SELECT arrival_seq, transaction_id, account_id, transaction_type,
    upper(regexp_replace(channel, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS channel,
    number AS amount, currency,
    upper(regexp_replace(status, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS status,
    moment AS transaction_timestamp, derived.*
FROM feed
