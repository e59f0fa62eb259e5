SELECT arrival_seq, transaction_id, 'clean' AS target, NULL AS reject_reason,
    derived.transaction_date, derived.is_high_value
FROM feed WHERE feed.reject_reason = ''
UNION ALL
SELECT arrival_seq, transaction_id, 'rejected', reject_reason, NULL, NULL FROM feed WHERE reject_reason <> ''
