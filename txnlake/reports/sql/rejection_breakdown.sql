SELECT reject_reason, count(*) AS occurrences FROM quarantined_transactions GROUP BY ALL
