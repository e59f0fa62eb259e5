SELECT arrival_seq, 'transaction_id' AS column_name, feed_date FROM feed WHERE transaction_id IS NULL
UNION ALL
SELECT arrival_seq, 'account_id', feed_date FROM feed WHERE coalesce(trim(account_id, ' '), '') = ''
UNION ALL
SELECT arrival_seq, 'amount', feed_date FROM feed WHERE number IS NULL
