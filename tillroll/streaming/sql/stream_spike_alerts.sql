WITH {{arrivals}}
SELECT arrival_id, transaction_id, user_id, transaction_amount, max(transaction_amount) OVER (
    PARTITION BY user_id ORDER BY arrival_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) AS previous_max
FROM (FROM stored_transactions UNION ALL BY NAME FROM added)
WHERE user_id IS NOT NULL
QUALIFY arrival_id IS NOT NULL AND transaction_amount > previous_max
