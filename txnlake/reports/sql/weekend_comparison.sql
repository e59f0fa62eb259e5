SELECT isodow(transaction_timestamp) > 5 AS is_weekend, count(*) AS transaction_count,
    (sign(sum(amount)) * ((200 * abs(sum(amount)) + count(amount))::HUGEINT // nullif(2 * count(amount), 0))
        * 0.01)::DECIMAL(12, 2) AS avg_amount,
    sum(amount)::DECIMAL(22, 2) AS total_value
FROM booked GROUP BY ALL
