SELECT transaction_id, user_id, product_id, transaction_time, transaction_amount, arrival_id,
    count(*) OVER (PARTITION BY transaction_id) AS copies
FROM incoming_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_id) = 1
