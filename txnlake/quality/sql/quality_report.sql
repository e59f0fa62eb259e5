WITH counts AS (
    SELECT count(*) AS total_records, count(*) FILTER (reject_reason = '') AS passed_records,
        total_records - passed_records AS failed_records, greatest(total_records, 1) AS base,
        ((2000 * passed_records + base) // (2 * base) * 0.1)::DECIMAL(4, 1) AS passed_pct,
        ((2000 * failed_records + base) // (2 * base) * 0.1)::DECIMAL(4, 1) AS failed_pct
    FROM feed
), per_rule AS (
    SELECT *, (SELECT count(*) FROM feed WHERE contains(reject_reason, code)) AS violations FROM rule_codes
)
SELECT * EXCLUDE (base), concat_ws(chr(10),
    'Total records processed : ' || total_records,
    'Passed validation       : ' || passed_records || ' (' || passed_pct || '%)',
    'Failed validation       : ' || failed_records || ' (' || failed_pct || '%)',
    'Violations by rule',
    (SELECT string_agg('  ' || lower(code) || ': ' || violations, chr(10) ORDER BY rule_order) FROM per_rule)
) AS report_text
FROM counts
