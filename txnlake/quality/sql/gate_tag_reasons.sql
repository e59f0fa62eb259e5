SELECT arrival_seq, transaction_id, reject_reason,
    (len(string_split(reject_reason, ';')) - 1)::INT AS failed_rules
FROM feed
