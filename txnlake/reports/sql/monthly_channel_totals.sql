SELECT channel, month, sum(amount)::DECIMAL(22, 2) AS monthly_total FROM booked GROUP BY ALL
