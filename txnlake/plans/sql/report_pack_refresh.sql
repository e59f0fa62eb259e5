SELECT report_name, row_count, control_total::DECIMAL(22, 2) AS control_total
FROM (
    SELECT 'daily_kpis', count(DISTINCT transaction_date), sum(amount) FROM booked
    UNION ALL SELECT 'mom_growth', count(DISTINCT (channel, month)), sum(amount) FROM booked
    UNION ALL SELECT 'top_accounts_limit', count(*), sum(total) FROM (
        SELECT sum(amount) AS total FROM booked GROUP BY account_id ORDER BY total DESC NULLS LAST LIMIT 10)
    UNION ALL SELECT 'high_value_monitor', count(*), sum(amount) FROM booked WHERE abs(amount) > 10000
    UNION ALL SELECT 'weekend_comparison', count(DISTINCT isodow(transaction_date) > 5), sum(amount) FROM booked
    UNION ALL SELECT 'load_health', 1, count(*) + (SELECT count(*) FROM booked) FROM quarantined_transactions
    UNION ALL SELECT 'rejection_breakdown', count(DISTINCT reject_reason), sum(1) FROM quarantined_transactions
) AS reports(report_name, row_count, control_total)
