SELECT lower(code) AS rule_name, rule_order,
    (SELECT count(*) FROM feed WHERE contains(reject_reason, code)) AS violations
FROM rule_codes
