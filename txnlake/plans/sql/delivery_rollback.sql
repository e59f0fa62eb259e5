SELECT arrival_seq, feed_date, transaction_id, if(reject_reason = '', 'clean', 'rejected') AS old_target,
    CASE WHEN is_withdrawn THEN 'withdrawn' WHEN reasons = '' THEN 'clean' ELSE 'rejected' END AS target,
    if(is_withdrawn, NULL, nullif(reasons, '')) AS reject_reason
FROM (
    SELECT *, feed_date IN (DATE '2026-01-15', DATE '2026-02-18') AS is_withdrawn,
        if(arrival_seq = min(arrival_seq) OVER (PARTITION BY is_withdrawn, transaction_id),
            replace(reject_reason, 'DUPLICATE_TRANSACTION_ID;', ''), reject_reason) AS reasons
    FROM feed)
