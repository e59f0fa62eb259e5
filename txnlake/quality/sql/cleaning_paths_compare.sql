SELECT * FROM (
    SELECT arrival_seq, transaction_id, reject_reason = '' AS in_gate,
        arrival_seq IN (SELECT arrival_seq FROM facts) AS in_model,
        arrival_seq IN (SELECT arrival_seq FROM lean_survivors WHERE kept) AS in_lean
    FROM feed)
WHERE in_gate <> in_model OR in_model <> in_lean
