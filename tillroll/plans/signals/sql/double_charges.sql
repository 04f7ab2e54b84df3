WITH {{purchases}}
SELECT transaction_id, lag(transaction_id) OVER alike AS previous_id, user_id, product_id, transaction_amount,
    micros - lag(micros) OVER alike AS gap_micros
FROM purchases
WINDOW alike AS (PARTITION BY user_id, product_id, transaction_amount ORDER BY micros, transaction_id)
QUALIFY gap_micros <= 60000000
