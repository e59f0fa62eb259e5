SELECT feed_date, lower(code) AS rule_name, count(*) AS total_records,
    count(*) FILTER (contains(reject_reason, code)) AS violations, 20 * violations > total_records AS is_alert
FROM (SELECT *, unnest((SELECT list(code) FROM rule_codes)) AS code FROM feed)
GROUP BY feed_date, code
