SELECT transaction_id, user_id,
    count(*) OVER last_hour AS count_1h,
    coalesce(sum(transaction_amount) OVER last_hour, 0)::DECIMAL(20, 2) AS spend_1h,
    count(*) OVER last_day AS count_24h,
    coalesce(sum(transaction_amount) OVER last_day, 0)::DECIMAL(20, 2) AS spend_24h
FROM stored_transactions
WHERE user_id IS NOT NULL AND transaction_time IS NOT NULL
WINDOW last_hour AS (PARTITION BY user_id ORDER BY epoch_us(transaction_time) RANGE 3599999999 PRECEDING),
    last_day AS (PARTITION BY user_id ORDER BY epoch_us(transaction_time) RANGE 86399999999 PRECEDING)
