SELECT count(*) FILTER (clean) AS clean_count, count(*) FILTER (NOT clean) AS rejected_count,
    count(*) AS total_ingested,
    ((20000 * clean_count + total_ingested) // nullif(2 * total_ingested, 0) * 0.01)::DECIMAL(5, 2)
        AS pass_rate_pct
FROM (SELECT true AS clean FROM booked UNION ALL SELECT false FROM quarantined_transactions)
