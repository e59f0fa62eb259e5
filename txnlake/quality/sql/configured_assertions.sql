WITH counts AS (
    SELECT column_name, text, count(*) AS n
    FROM feed_text UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (arrival_seq, feed_date))))
    GROUP BY ALL
), tested AS (
    SELECT check_id, text, n,
        check_kind IN ('not_null', 'unique', 'accepted_values') AND column_name IN (
            'transaction_id', 'account_id', 'transaction_type', 'channel', 'amount', 'currency', 'status',
            'transaction_timestamp') AS is_valid,
        CASE check_kind WHEN 'not_null' THEN text IS NULL WHEN 'unique' THEN text IS NOT NULL AND n > 1
            ELSE text IS NOT NULL AND NOT coalesce(list_contains(accepted, text), false) END AS fails
    FROM column_checks LEFT JOIN counts USING (column_name)
)
SELECT check_id,
    CASE WHEN NOT is_valid THEN 'invalid' WHEN sum(n) FILTER (fails) > 0 THEN 'fail' ELSE 'pass' END AS verdict,
    if(is_valid, coalesce(sum(n) FILTER (fails), 0), NULL)::BIGINT AS failing_rows,
    if(is_valid, count(text) FILTER (fails), NULL) AS failing_values
FROM tested GROUP BY check_id, is_valid
