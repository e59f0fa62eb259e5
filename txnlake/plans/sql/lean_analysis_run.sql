SELECT channel, count(*) AS transaction_count, sum(money)::DECIMAL(22, 2) AS total_amount,
    (sign(sum(money)) * ((200 * abs(sum(money)) + count(money))::HUGEINT // nullif(2 * count(money), 0))
        * 0.01)::DECIMAL(12, 2) AS avg_amount
FROM lean_survivors WHERE kept GROUP BY ALL
