SELECT account_id, count(*) AS transaction_count, sum(amount)::DECIMAL(22, 2) AS total_value,
    rank() OVER (ORDER BY total_value DESC NULLS LAST) AS value_rank
FROM booked GROUP BY account_id
