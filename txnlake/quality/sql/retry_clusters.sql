WITH RECURSIVE firsts AS (
    SELECT arrival_seq AS here, min(arrival_seq) OVER (PARTITION BY transaction_id) AS there
    FROM feed WHERE transaction_id IS NOT NULL
    UNION
    SELECT arrival_seq, min(arrival_seq) OVER (PARTITION BY account_id, money, moment)
    FROM feed WHERE account_id IS NOT NULL AND money IS NOT NULL AND moment IS NOT NULL
), links AS (
    SELECT here, there FROM firsts WHERE here <> there UNION SELECT there, here FROM firsts WHERE here <> there
), reach(arrival_seq, origin) AS (
    SELECT here, here FROM links
    UNION
    SELECT there, origin FROM reach JOIN links ON here = arrival_seq WHERE there > origin
), members AS (
    SELECT arrival_seq, min(origin) AS cluster_id FROM reach GROUP BY arrival_seq
)
SELECT arrival_seq, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_rows,
    count(DISTINCT transaction_id) OVER (PARTITION BY cluster_id) AS cluster_ids
FROM members JOIN feed_text USING (arrival_seq)
