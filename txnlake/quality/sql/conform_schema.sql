UNPIVOT (
    SELECT arrival_seq,
        CASE WHEN transaction_id IS NULL THEN 'missing'
            WHEN contains(reject_reason, 'DUPLICATE') THEN 'duplicate_key' END AS transaction_id,
        if(COLUMNS(['account_id', 'transaction_type', 'channel', 'currency', 'status']) IS NULL, 'missing', NULL),
        CASE WHEN amount IS NULL THEN 'missing' WHEN number IS NULL THEN 'unreadable'
            WHEN money IS NULL THEN 'out_of_range' END AS amount,
        CASE WHEN transaction_timestamp IS NULL THEN 'missing'
            WHEN moment IS NULL THEN 'unreadable' END AS transaction_timestamp
    FROM feed)
ON COLUMNS(* EXCLUDE (arrival_seq)) INTO NAME column_name VALUE violation
