SELECT arrival_seq, reject_reason || added AS reject_reason, reject_reason = '' AS newly_rejected
FROM (
    SELECT *, concat(
        if(transaction_id IS NULL, 'MISSING_TRANSACTION_ID;', ''),
        if(transaction_type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT'), '', 'INVALID_TYPE;'),
        if(currency = 'EUR', '', 'INVALID_CURRENCY;'),
        if(money IS NULL, 'INVALID_AMOUNT;', ''),
        if(transaction_timestamp IS NOT NULL AND moment IS NULL, 'INVALID_TIMESTAMP;', ''),
        if(moment::DATE > feed_date, 'FUTURE_TIMESTAMP;', '')) AS added
    FROM feed)
WHERE reject_reason || added <> ''
