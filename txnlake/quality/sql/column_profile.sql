SELECT column_name,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (text = ''), 0)::BIGINT AS empty_count,
    coalesce(sum(n) FILTER (text <> trim(text, ' ')), 0)::BIGINT AS padded_count,
    count(*) FILTER (text <> '') AS distinct_count,
    (max(length(text)) FILTER (text <> ''))::INT AS max_length,
    first(text ORDER BY n DESC, text) FILTER (text <> '') AS top_value,
    max(n) FILTER (text <> '') AS top_count
FROM (
    SELECT unnest(['transaction_id', 'account_id', 'transaction_type', 'channel', 'amount', 'currency', 'status',
        'transaction_timestamp']) AS column_name)
LEFT JOIN (
    SELECT column_name, text, count(*) AS n
    FROM raw_transactions
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (arrival_seq, feed_date))))
    GROUP BY ALL) USING (column_name)
GROUP BY column_name
