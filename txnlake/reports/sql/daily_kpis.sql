SELECT transaction_date, count(*) AS transaction_count, sum(amount)::DECIMAL(22, 2) AS total_value,
    (sign(sum(amount)) * ((200 * abs(sum(amount)) + count(amount))::HUGEINT // nullif(2 * count(amount), 0))
        * 0.01)::DECIMAL(12, 2) AS avg_transaction_value
FROM booked GROUP BY ALL
