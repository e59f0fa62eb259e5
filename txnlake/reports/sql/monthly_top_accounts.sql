WITH leaders AS (
    SELECT channel, month, account_id, sum(amount)::DECIMAL(22, 2) AS total_value,
        rank() OVER (PARTITION BY channel, month ORDER BY total_value DESC) AS value_rank
    FROM booked WHERE amount IS NOT NULL GROUP BY channel, month, account_id QUALIFY value_rank <= 10
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM leaders earlier
    WHERE earlier.channel = leaders.channel AND earlier.account_id = leaders.account_id
        AND earlier.month + INTERVAL 1 MONTH = leaders.month) AS is_new
FROM leaders
