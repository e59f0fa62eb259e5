WITH announced AS (
    SELECT feed_date, count(*) AS batches,
        if(bool_or(row_count IS NULL), NULL, sum(row_count))::BIGINT AS announced_rows,
        if(bool_or(amount_total IS NULL), NULL, sum(amount_total))::DECIMAL(22, 2) AS announced_value
    FROM (SELECT * FROM delivery_controls QUALIFY control_id = max(control_id) OVER (PARTITION BY feed_date, batch_no))
    GROUP BY feed_date
), received AS (SELECT feed_date, count(*) AS records, sum(money) AS value FROM feed GROUP BY feed_date)
SELECT feed_date, batches, announced_rows, announced_value,
    coalesce(records, 0) AS received_rows, coalesce(value, 0)::DECIMAL(22, 2) AS received_value,
    CASE WHEN batches IS NULL THEN 'not_announced'
        WHEN received_rows < announced_rows THEN 'rows_lost'
        WHEN received_rows > announced_rows THEN 'rows_gained'
        WHEN received_value <> announced_value THEN 'value_differs'
        WHEN announced_rows IS NULL OR announced_value IS NULL THEN 'unverifiable'
        ELSE 'agreed' END AS finding
FROM announced FULL JOIN received USING (feed_date)
