SELECT file_name, len(content) AS line_count,
    first(file_name) OVER (PARTITION BY content ORDER BY first_seq) AS original_file,
    original_file <> file_name AS is_redelivery
FROM (
    SELECT file_name, list(line_text ORDER BY line_seq) AS content, min(line_seq) AS first_seq
    FROM feed_lines GROUP BY file_name)
