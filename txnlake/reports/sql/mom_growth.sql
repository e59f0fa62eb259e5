SELECT channel, month, monthly_total, prev_month_total,
    (sign(change) * sign(base) * ((20000 * abs(change) + abs(base)) // nullif(2 * abs(base), 0))
        * 0.01)::DECIMAL(28, 2) AS mom_growth_pct
FROM (
    SELECT channel, month, sum(amount)::DECIMAL(22, 2) AS monthly_total,
        lag(monthly_total) OVER (PARTITION BY channel ORDER BY month) AS prev_month_total,
        (100 * prev_month_total)::HUGEINT AS base, (100 * monthly_total)::HUGEINT - base AS change
    FROM booked GROUP BY channel, month)
