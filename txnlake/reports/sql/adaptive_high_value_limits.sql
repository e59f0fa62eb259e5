WITH RECURSIVE logs AS (
    SELECT channel, ln(abs(amount)) AS x FROM booked WHERE amount <> 0
), passes(channel, number, kept, cut, unsettled) AS (
    SELECT channel, -1, count(*), max(x), true FROM logs GROUP BY channel
    UNION ALL
    SELECT channel, number + 1, count(*), avg(x) + 3 * stddev_pop(x),
        min(x) < max(x) AND max(x) > avg(x) + 3 * stddev_pop(x)
    FROM passes JOIN logs USING (channel) WHERE unsettled AND x <= cut GROUP BY channel, number
)
SELECT channel, max(kept) AS amount_count, max(kept) - min(kept) AS removed_count, max(number)::INT AS rounds,
    exp(arg_max(cut, number)) AS amount_limit
FROM passes GROUP BY channel
