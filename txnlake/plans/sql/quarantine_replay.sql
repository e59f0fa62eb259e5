SELECT * FROM (
    SELECT transaction_id, account_id, nullif(transaction_type, '') AS transaction_type,
        upper(regexp_replace(channel, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS channel,
        amount, nullif(currency, '') AS currency,
        upper(regexp_replace(status, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS status,
        try_cast(trim(transaction_timestamp) AS TIMESTAMP) AS transaction_timestamp, feed_date
    FROM quarantined_transactions
    WHERE regexp_full_match(
        transaction_timestamp, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *'))
WHERE transaction_id <> '' AND transaction_id NOT IN (SELECT transaction_id FROM booked)
    AND account_id <> '' AND year(transaction_timestamp) > 0
    AND status IN ('COMPLETED', 'PENDING', 'FAILED', 'REVERSED')
    AND channel IN ('ATM', 'ONLINE', 'BRANCH', 'MOBILE', 'POS')
    AND NOT coalesce(transaction_type = 'DEPOSIT' AND amount < 0, false)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY feed_date, account_id, transaction_type, channel, amount, currency, status, transaction_timestamp) = 1
