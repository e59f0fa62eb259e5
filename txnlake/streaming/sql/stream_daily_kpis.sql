SELECT moment::DATE AS transaction_date, count(*) AS transaction_count, sum(money)::DECIMAL(22, 2) AS total_value,
    (sign(sum(money)) * ((200 * abs(sum(money)) + count(money))::HUGEINT // nullif(2 * count(money), 0))
        * 0.01)::DECIMAL(12, 2) AS avg_transaction_value
FROM feed WHERE reject_reason = '' AND moment IS NOT NULL GROUP BY ALL
