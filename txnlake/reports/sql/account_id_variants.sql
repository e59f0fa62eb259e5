SELECT *, count(*) OVER account AS spellings, (sum(total_value) OVER account)::DECIMAL(22, 2) AS combined_value
FROM (
    SELECT account_id, count(*) AS transaction_count, sum(amount)::DECIMAL(22, 2) AS total_value,
        upper(regexp_replace(account_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS standard_id
    FROM booked_transactions GROUP BY account_id)
WHERE standard_id <> ''
WINDOW account AS (PARTITION BY standard_id)
QUALIFY spellings > 1
