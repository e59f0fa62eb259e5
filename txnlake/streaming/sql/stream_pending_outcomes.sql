SELECT pending.transaction_id, pending_at, coalesce(status, 'UNSETTLED') AS outcome, moment AS outcome_at
FROM (
    SELECT transaction_id, min(moment) AS pending_at FROM feed
    WHERE status = 'PENDING' AND transaction_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL) pending
LEFT JOIN feed ON feed.transaction_id = pending.transaction_id AND status IN ('COMPLETED', 'FAILED', 'REVERSED')
    AND moment BETWEEN pending_at AND pending_at + INTERVAL 72 HOURS
QUALIFY row_number() OVER (PARTITION BY pending.transaction_id ORDER BY moment, arrival_seq) = 1
