SELECT *, raw_count - deduped_count AS duplicates_removed, deduped_count - clean_count AS filtered_out,
    ((2000 * clean_count + raw_count) // nullif(2 * raw_count, 0) * 0.1)::DECIMAL(4, 1) AS pass_rate_pct
FROM (
    SELECT (SELECT count(*) FROM feed_text) AS raw_count, count(*) AS deduped_count,
        count(*) FILTER (kept) AS clean_count
    FROM lean_survivors)
