SELECT lower(code) AS rule_name,
    count(reject_reason) AS violations,
    count(*) FILTER (reject_reason = code || ';') AS sole_rows,
    coalesce(sum(money) FILTER (reject_reason = code || ';'), 0)::DECIMAL(22, 2) AS sole_value
FROM rule_codes LEFT JOIN feed ON contains(reject_reason, code || ';')
GROUP BY code
