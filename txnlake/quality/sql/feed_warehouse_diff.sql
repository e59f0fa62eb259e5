SELECT arrival_seq, transaction_id,
    concat_ws(',',
        if(f.account_id IS DISTINCT FROM nullif(b.account_id, ''), 'account_id', NULL),
        if(f.transaction_type IS DISTINCT FROM nullif(b.transaction_type, ''), 'transaction_type', NULL),
        if(f.channel IS DISTINCT FROM nullif(b.channel, ''), 'channel', NULL),
        if(f.money IS DISTINCT FROM b.amount, 'amount', NULL),
        if(f.currency IS DISTINCT FROM nullif(b.currency, ''), 'currency', NULL),
        if(f.status IS DISTINCT FROM nullif(b.status, ''), 'status', NULL),
        if(f.moment IS DISTINCT FROM b.transaction_timestamp, 'transaction_timestamp', NULL)
    ) AS differing_columns,
    (f.money - b.amount)::DECIMAL(13, 2) AS amount_change
FROM feed f JOIN booked b USING (transaction_id)
