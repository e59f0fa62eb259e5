SELECT arrival_seq, transaction_id, transaction_type, number AS amount FROM feed WHERE negative_deposit
