SELECT 'transactions_clean' AS table_name, count(*) AS row_count, count(*) - count(amount) AS null_amounts,
    sum(amount)::DECIMAL(22, 2) AS total_amount
FROM booked
UNION ALL
SELECT 'transactions_rejected', count(*), count(*) - count(amount), sum(amount)::DECIMAL(22, 2)
FROM quarantined_transactions
