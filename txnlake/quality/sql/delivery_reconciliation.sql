SELECT feed_date,
    count(*) AS received_rows,
    coalesce(sum(money), 0)::DECIMAL(22, 2) AS received_value,
    count(*) FILTER (outcome = 'passed') AS passed_rows,
    coalesce(sum(money) FILTER (outcome = 'passed'), 0)::DECIMAL(22, 2) AS passed_value,
    count(*) FILTER (outcome = 'repeated') AS repeated_rows,
    coalesce(sum(money) FILTER (outcome = 'repeated'), 0)::DECIMAL(22, 2) AS repeated_value,
    count(*) FILTER (outcome = 'faulty') AS faulty_rows,
    coalesce(sum(money) FILTER (outcome = 'faulty'), 0)::DECIMAL(22, 2) AS faulty_value
FROM (
    SELECT *, CASE
        WHEN reject_reason = '' THEN 'passed'
        WHEN contains(reject_reason, 'DUPLICATE_TRANSACTION_ID;') THEN 'repeated'
        ELSE 'faulty' END AS outcome
    FROM feed)
GROUP BY feed_date
