complete AS (
    SELECT *, date_trunc('month', transaction_time)::DATE AS month_start
    FROM stored_transactions
    WHERE user_id IS NOT NULL AND transaction_time IS NOT NULL AND transaction_amount IS NOT NULL
)
