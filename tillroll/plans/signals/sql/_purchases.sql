purchases AS (
    SELECT *, epoch_us(transaction_time) AS micros
    FROM stored_transactions
    WHERE transaction_amount > 0 AND user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_time IS NOT NULL
)
