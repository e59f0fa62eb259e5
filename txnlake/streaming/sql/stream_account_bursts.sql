WITH marked AS (
    SELECT *, transaction_timestamp > INTERVAL 15 MINUTES
        + lag(transaction_timestamp) OVER (PARTITION BY account_id ORDER BY transaction_timestamp) AS opens
    FROM booked
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY transaction_timestamp) AS burst
    FROM marked
)
SELECT account_id, min(transaction_timestamp) AS burst_start, max(transaction_timestamp) AS burst_end,
    count(*) AS transaction_count, sum(amount)::DECIMAL(22, 2) AS total_value
FROM numbered GROUP BY account_id, burst HAVING count(*) >= 5
