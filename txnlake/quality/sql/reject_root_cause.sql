WITH ingested AS (
    SELECT month, if(channel IN ('ATM', 'ONLINE', 'BRANCH', 'MOBILE', 'POS'), channel, 'OTHER') AS channel,
        reject_reason
    FROM (
        SELECT month, channel, '' AS reject_reason FROM booked
        UNION ALL
        SELECT date_trunc('month', coalesce(CASE WHEN regexp_full_match(
                transaction_timestamp, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
            AND NOT starts_with(trim(transaction_timestamp), '0000')
            THEN try_cast(trim(transaction_timestamp) AS TIMESTAMP) END, feed_date))::DATE, channel, reject_reason
        FROM quarantined_transactions)
), coded AS (
    SELECT month, channel, unnest(list_distinct(string_split(reject_reason, ';'))) AS code, ingested_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY month, channel) AS ingested_rows FROM ingested)
)
SELECT month, channel, code, count(*) AS rejected_rows, ingested_rows, count(*) / ingested_rows AS reject_rate
FROM coded WHERE code <> '' GROUP BY month, channel, code, ingested_rows
