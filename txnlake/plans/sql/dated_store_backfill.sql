SELECT transaction_date, count(*) FILTER (NOT added) AS booked_rows, count(*) FILTER (added) AS added_rows,
    sum(amount)::DECIMAL(22, 2) AS total_value
FROM (
    SELECT transaction_date, amount, false AS added FROM booked
    UNION ALL
    SELECT moment::DATE, money, true FROM feed ANTI JOIN booked USING (transaction_id)
    WHERE reject_reason = '' AND moment IS NOT NULL AND transaction_id IS NOT NULL)
GROUP BY ALL
