SELECT arrival_seq, 'amount' AS column_name, amount AS bad_text, reject_reason = '' AS passes_gate
FROM feed WHERE amount IS NOT NULL AND number IS NULL
UNION ALL
SELECT arrival_seq, 'transaction_timestamp', transaction_timestamp, reject_reason = ''
FROM feed WHERE transaction_timestamp IS NOT NULL AND moment IS NULL
