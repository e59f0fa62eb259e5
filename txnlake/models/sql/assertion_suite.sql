SELECT check_name, failures, failures = 0 AS passed
FROM (VALUES
    ('stg_id_unique', (SELECT count(*) FROM (
        SELECT 1 FROM staged WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1))),
    ('stg_id_not_null', (SELECT count(*) FROM staged WHERE transaction_id IS NULL)),
    ('stg_status_accepted', (SELECT count(DISTINCT status) FROM staged
        WHERE status NOT IN ('COMPLETED', 'PENDING', 'FAILED', 'REVERSED', 'UNKNOWN_STATUS'))),
    ('stg_channel_accepted', (SELECT count(DISTINCT channel) FROM staged
        WHERE channel NOT IN ('ATM', 'ONLINE', 'BRANCH', 'MOBILE', 'POS'))),
    ('fct_id_unique', (SELECT count(*) FROM (
        SELECT 1 FROM facts WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1))),
    ('fct_id_not_null', (SELECT count(*) FROM facts WHERE transaction_id IS NULL)),
    ('fct_account_not_null', (SELECT count(*) FROM facts WHERE account_id IS NULL)),
    ('fct_amount_not_null', (SELECT count(*) FROM facts WHERE amount IS NULL)),
    ('fct_no_negative_deposits', (SELECT count(*) FROM facts WHERE transaction_type = 'DEPOSIT' AND amount < 0))
) AS verdicts(check_name, failures)
