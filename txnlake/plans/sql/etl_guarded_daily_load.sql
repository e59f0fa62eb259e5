WITH RECURSIVE deliveries AS (
    SELECT feed_date, count(*) AS records, list(id) AS ids, list(id) FILTER (is_first AND is_valid) AS valid_ids
    FROM (
        SELECT feed_date, coalesce(transaction_id, '') AS id,
            arrival_seq = min(arrival_seq) OVER (PARTITION BY feed_date, transaction_id) AS is_first,
            replace(reject_reason, 'DUPLICATE_TRANSACTION_ID;', '') = '' AS is_valid
        FROM feed)
    GROUP BY feed_date
), days(run_date, total_records, failed_records, loaded_ids) AS (
    SELECT min(feed_date) - 1, NULL::BIGINT, NULL::BIGINT, []::VARCHAR[] FROM deliveries
    UNION ALL
    SELECT run_date + 1, coalesce(records, 0) AS total,
        total - coalesce(len(valid_ids) - len(list_intersect(valid_ids, loaded_ids)), 0) AS failed,
        if(10 * failed > total, loaded_ids, list_concat(loaded_ids, coalesce(ids, [])))
    FROM days LEFT JOIN deliveries ON feed_date = run_date + 1
    WHERE run_date < (SELECT max(feed_date) FROM deliveries)
)
SELECT run_date,
    CASE WHEN total_records = 0 THEN 'empty' WHEN is_held THEN 'held' ELSE 'loaded' END AS outcome,
    total_records, failed_records,
    (sum(if(is_held, 0, total_records - failed_records)) OVER so_far)::BIGINT AS clean_rows,
    (sum(if(is_held, 0, failed_records)) OVER so_far)::BIGINT AS rejected_rows
FROM (SELECT * EXCLUDE (loaded_ids), 10 * failed_records > total_records AS is_held FROM days)
WHERE total_records IS NOT NULL
WINDOW so_far AS (ORDER BY run_date)
