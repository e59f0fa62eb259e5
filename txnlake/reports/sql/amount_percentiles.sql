SELECT channel, transaction_type, len(sizes) AS amount_count,
    sizes[(50 * len(sizes) + 99) // 100] AS p50, sizes[(90 * len(sizes) + 99) // 100] AS p90,
    sizes[(99 * len(sizes) + 99) // 100] AS p99, sizes[-1] AS max_amount, high_value_count
FROM (
    SELECT channel, transaction_type, list_sort(list(abs(amount))) AS sizes,
        count(*) FILTER (abs(amount) > 10000) AS high_value_count
    FROM booked WHERE amount IS NOT NULL GROUP BY ALL)
