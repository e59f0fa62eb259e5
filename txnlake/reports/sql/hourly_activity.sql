WITH slots AS (SELECT channel, count(*) AS channel_rows, unnest(range(168)) AS slot FROM booked GROUP BY channel)
SELECT slots.channel, dayname(DATE '2024-01-01' + (slot // 24)::INT) AS day_of_week,
    (slot % 24)::INT AS transaction_hour, count(transaction_id) AS transaction_count,
    count(*) FILTER (status = 'FAILED') AS failed_count, transaction_count / channel_rows AS channel_share,
    sum(amount)::DECIMAL(22, 2) AS total_value
FROM slots LEFT JOIN booked ON booked.channel = slots.channel
    AND slot = 24 * (isodow(transaction_timestamp) - 1) + hour(transaction_timestamp)
GROUP BY slots.channel, slot, channel_rows
