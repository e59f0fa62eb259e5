WITH seen AS (
    SELECT transaction_id, status, transaction_timestamp AS moment, NULL AS arrival_seq FROM booked
    UNION ALL
    SELECT transaction_id, status, moment, arrival_seq
    FROM feed WHERE transaction_id IS NOT NULL AND status_listed AND moment IS NOT NULL
), marked AS (
    SELECT *, row_number() OVER history AS place, status IS DISTINCT FROM lag(status) OVER history AS opens
    FROM seen WINDOW history AS (PARTITION BY transaction_id ORDER BY moment, arrival_seq NULLS FIRST)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY transaction_id ORDER BY place) AS version FROM marked
)
SELECT transaction_id, version, status, min(moment) AS valid_from,
    lead(min(moment)) OVER (PARTITION BY transaction_id ORDER BY version) AS valid_to,
    valid_to IS NULL AS is_current, count(*) AS observations
FROM numbered GROUP BY transaction_id, version, status
