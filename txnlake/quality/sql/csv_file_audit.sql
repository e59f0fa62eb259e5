SELECT file_name,
    (SELECT count(*) FROM file_records r WHERE r.file_name = h.file_name) AS record_count,
    (SELECT count(*) FROM file_records r WHERE r.file_name = h.file_name AND is_malformed) AS malformed_count,
    (SELECT count(*) FROM file_records r WHERE r.file_name = h.file_name AND len(fields) < len(r.header))
        AS short_count,
    (SELECT count(*) FROM split_lines l WHERE l.file_name = h.file_name AND NOT is_header AND line_text = '')
        AS blank_count,
    coalesce(array_to_string(list_filter(standard, lambda name: NOT list_contains(header, name)), ','), '')
        AS missing_columns,
    len(list_filter(header, lambda name: NOT list_contains(standard, name)))::INT AS extra_column_count,
    header = standard AS is_standard
FROM (
    SELECT *, ['transaction_id', 'account_id', 'transaction_type', 'channel', 'amount', 'currency', 'status',
        'transaction_timestamp'] AS standard
    FROM file_headers) h
