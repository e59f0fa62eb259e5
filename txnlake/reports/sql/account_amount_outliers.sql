WITH medians AS (
    SELECT account_id, list_sort(list(abs(amount)))[(count(*) + 1) // 2] AS median_size
    FROM booked WHERE amount IS NOT NULL GROUP BY account_id HAVING count(*) >= 10
), spreads AS (
    SELECT account_id, median_size,
        list_sort(list(abs(abs(amount) - median_size)))[(count(*) + 1) // 2]::DECIMAL(12, 2) AS median_deviation
    FROM booked JOIN medians USING (account_id) WHERE amount IS NOT NULL GROUP BY account_id, median_size
)
SELECT transaction_id, account_id, amount, median_size, median_deviation
FROM booked JOIN spreads USING (account_id) WHERE abs(amount) > median_size + 20 * median_deviation
