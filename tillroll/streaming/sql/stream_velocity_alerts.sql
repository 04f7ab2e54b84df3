SELECT user_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    count(DISTINCT transaction_id) AS txn_count
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, transaction_time) - to_minutes(unnest([0, 5])) AS window_start
    FROM incoming_transactions WHERE user_id IS NOT NULL AND transaction_time IS NOT NULL
)
GROUP BY user_id, window_start HAVING txn_count >= 5
