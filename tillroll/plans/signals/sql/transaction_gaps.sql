SELECT transaction_id, user_id, transaction_time,
    if(transaction_time IS NULL, NULL, lag(transaction_id) OVER own) AS previous_id,
    (epoch_us(transaction_time) - epoch_us(lag(transaction_time) OVER own)) / 60e6 AS gap_mins
FROM stored_transactions
WHERE user_id IS NOT NULL
WINDOW own AS (PARTITION BY user_id ORDER BY transaction_time NULLS LAST, transaction_id)
