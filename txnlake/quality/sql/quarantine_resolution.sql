SELECT cases.*,
    CASE WHEN is_booked THEN 'booked' WHEN feed_date IS NOT NULL THEN 'resent' ELSE 'open' END AS state,
    if(state = 'resent', feed_date - first_rejected, NULL)::INT AS days_to_resend
FROM (
    SELECT transaction_id, count(*) AS times_rejected, min(feed_date) AS first_rejected
    FROM quarantined_transactions WHERE transaction_id <> '' GROUP BY ALL) cases
LEFT JOIN (SELECT transaction_id, true AS is_booked FROM booked) USING (transaction_id)
LEFT JOIN (SELECT transaction_id, feed_date FROM feed WHERE reject_reason = '') USING (transaction_id)
