WITH candidates AS (
    SELECT *, NULL AS arrival_seq FROM booked_transactions
    UNION ALL
    SELECT transaction_id, account_id, transaction_type, channel, money, currency, status, moment, arrival_seq
    FROM feed
    WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND moment IS NOT NULL
        AND status_listed AND channel_listed AND NOT negative_deposit
), merged AS (
    SELECT * EXCLUDE (arrival_seq) FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY transaction_timestamp DESC, arrival_seq DESC NULLS LAST) = 1
)
SELECT *, 'unchanged' AS merge_action FROM (FROM merged INTERSECT FROM booked_transactions)
UNION ALL
SELECT *, if(transaction_id IN (SELECT transaction_id FROM booked), 'updated', 'inserted')
FROM (FROM merged EXCEPT FROM booked_transactions)
