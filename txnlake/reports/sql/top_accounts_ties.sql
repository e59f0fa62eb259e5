SELECT account_id, sum(amount)::DECIMAL(22, 2) AS total_value,
    rank() OVER (ORDER BY total_value DESC NULLS LAST) AS rank
FROM booked GROUP BY account_id QUALIFY rank <= 10
