SELECT feed_date, count(*) AS total_records, count(*) FILTER (reject_reason <> '') AS failed_records,
    failed_records / total_records AS failure_rate, 10 * failed_records > total_records AS is_alert
FROM feed GROUP BY feed_date
