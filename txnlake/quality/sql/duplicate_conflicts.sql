SELECT transaction_id, count(*) AS copies,
    count(DISTINCT [account_id, transaction_type, channel, amount, currency, status, transaction_timestamp])
        AS versions,
    concat_ws(',',
        if(count(DISTINCT [account_id]) > 1, 'account_id', NULL),
        if(count(DISTINCT [transaction_type]) > 1, 'transaction_type', NULL),
        if(count(DISTINCT [channel]) > 1, 'channel', NULL),
        if(count(DISTINCT [amount]) > 1, 'amount', NULL),
        if(count(DISTINCT [currency]) > 1, 'currency', NULL),
        if(count(DISTINCT [status]) > 1, 'status', NULL),
        if(count(DISTINCT [transaction_timestamp]) > 1, 'transaction_timestamp', NULL)) AS differing_columns,
    min(feed_date) AS first_feed_date, max(feed_date) AS last_feed_date
FROM feed_text WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING copies > 1
