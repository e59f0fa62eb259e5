-- Views of the archive that the plain SQL of several queries builds on (DuckDB).
WITH feed_text AS (
    SELECT arrival_seq, feed_date, nullif(COLUMNS(* EXCLUDE (arrival_seq, feed_date)), '')
    FROM raw_transactions
),
-- Delivered lines, split into unquoted fields. `fields` is null where the quoting is broken.
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(',' || body, '(,("([^"]|"")*"|[^",]*))*') THEN list_transform(
        regexp_extract_all(',' || body, ',("(?:[^"]|"")*"|[^",]*)', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)) END AS fields
    FROM (
        SELECT *,
            line_seq = min(line_seq) OVER (PARTITION BY file_name) AS is_header,
            if(is_header AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS body
        FROM feed_lines)
),
file_headers AS (SELECT file_name, coalesce(fields, []) AS header FROM split_lines WHERE is_header),
file_records AS (
    SELECT line_seq, file_name, fields, header, coalesce(len(fields) > len(header), true) AS is_malformed
    FROM split_lines JOIN file_headers USING (file_name)
    WHERE NOT is_header AND line_text <> ''
),
file_types AS (
    WITH names AS (
        SELECT file_name, generate_subscripts(header, 1)::INT AS column_position, unnest(header) AS column_name
        FROM file_headers
    ), cells AS (
        SELECT file_name, generate_subscripts(fields, 1)::INT AS column_position, nullif(unnest(fields), '') AS text
        FROM file_records WHERE NOT is_malformed
    )
    SELECT file_name, column_position, column_name,
        CASE WHEN bool_and(regexp_full_match(text, '[+-]?\d{1,18}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)) FILTER (text IS NOT NULL) THEN 'double'
            WHEN bool_and(regexp_full_match(text, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
                AND coalesce(year(try_cast(trim(text) AS TIMESTAMP)) > 0, false)) FILTER (text IS NOT NULL)
                THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
        count(text) AS value_count
    FROM names LEFT JOIN cells USING (file_name, column_position)
    GROUP BY file_name, column_position, column_name
),
-- The feed three ways: as archived, as read from its own CSV export, and as delivered in files.
texts AS NOT MATERIALIZED (
    SELECT 'archive' AS source, * FROM feed_text
    UNION ALL
    SELECT source, arrival_seq, feed_date,
        CASE WHEN COLUMNS(* EXCLUDE (source, arrival_seq, feed_date)) NOT IN (
            '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN COLUMNS(* EXCLUDE (source, arrival_seq, feed_date)) END
    FROM (
        SELECT 'export' AS source, * FROM feed_text
        UNION ALL
        SELECT 'files', line_seq, NULL,
            fields[list_position(header, 'transaction_id')], fields[list_position(header, 'account_id')],
            fields[list_position(header, 'transaction_type')], fields[list_position(header, 'channel')],
            fields[list_position(header, 'amount')], fields[list_position(header, 'currency')],
            fields[list_position(header, 'status')], fields[list_position(header, 'transaction_timestamp')]
        FROM file_records WHERE NOT is_malformed)
),
parsed AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(amount AS DOUBLE)) THEN try_cast(amount AS DOUBLE) END AS number,
        CASE WHEN number IS NOT NULL THEN try_cast(amount AS DECIMAL(12, 2)) END AS money,
        CASE WHEN regexp_full_match(
                transaction_timestamp, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
            AND NOT starts_with(trim(transaction_timestamp, ' '), '0000')
            THEN try_cast(trim(transaction_timestamp, ' ') AS TIMESTAMP) END AS moment,
        coalesce(status IN ('COMPLETED', 'PENDING', 'FAILED', 'REVERSED'), false) AS status_listed,
        coalesce(channel IN ('ATM', 'ONLINE', 'BRANCH', 'MOBILE', 'POS'), false) AS channel_listed,
        coalesce(transaction_type = 'DEPOSIT' AND number < 0, false) AS negative_deposit
    FROM texts
),
gated AS NOT MATERIALIZED (
    SELECT *, concat(
        if(account_id IS NULL, 'MISSING_ACCOUNT_ID;', ''),
        if(transaction_timestamp IS NULL, 'MISSING_TIMESTAMP;', ''),
        if(arrival_seq > min(arrival_seq) OVER (PARTITION BY source, transaction_id), 'DUPLICATE_TRANSACTION_ID;', ''),
        if(status_listed, '', 'INVALID_STATUS;'),
        if(channel_listed, '', 'INVALID_CHANNEL;'),
        if(negative_deposit, 'NEGATIVE_DEPOSIT_AMOUNT;', '')) AS reject_reason,
        struct_pack(
            transaction_date := moment::DATE,
            transaction_hour := hour(moment)::INT,
            day_of_week := dayname(moment),
            is_weekend := coalesce(isodow(moment) > 5, false),
            is_high_value := coalesce(abs(number) > 10000, false)) AS derived
    FROM parsed
),
feed AS (SELECT * EXCLUDE (source) FROM gated WHERE source = 'archive'),
rule_codes AS (
    SELECT unnest(codes) AS code, generate_subscripts(codes, 1)::INT AS rule_order
    FROM (SELECT ['MISSING_ACCOUNT_ID', 'MISSING_TIMESTAMP', 'DUPLICATE_TRANSACTION_ID',
                  'INVALID_STATUS', 'INVALID_CHANNEL', 'NEGATIVE_DEPOSIT_AMOUNT'] AS codes)
),
staged AS (
    SELECT arrival_seq, transaction_id, nullif(trim(account_id, ' '), '') AS account_id, transaction_type,
        upper(trim(channel, ' ')) AS channel, number AS amount, currency, upper(trim(status, ' ')) AS status,
        moment AS transaction_timestamp, derived, count(*) OVER (PARTITION BY transaction_id) AS copies
    FROM feed
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY moment NULLS LAST, arrival_seq) = 1
),
facts AS (
    SELECT * FROM staged
    WHERE account_id IS NOT NULL AND transaction_timestamp IS NOT NULL
        AND (transaction_type <> 'DEPOSIT' OR amount >= 0)
),
lean_survivors AS (
    SELECT *, account_id IS NOT NULL AND moment IS NOT NULL
        AND coalesce(transaction_type <> 'DEPOSIT' OR number >= 0, false) AS kept
    FROM feed
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY moment NULLS FIRST, arrival_seq) = 1
),
booked AS (
    SELECT *, transaction_timestamp::DATE AS transaction_date,
        date_trunc('month', transaction_timestamp)::DATE AS month
    FROM booked_transactions
)
