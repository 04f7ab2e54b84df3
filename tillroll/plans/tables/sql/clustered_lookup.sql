SELECT transaction_id, user_id, product_id, transaction_time, transaction_amount
FROM stored_transactions
WHERE transaction_time::DATE BETWEEN DATE '2025-03-15' AND DATE '2025-04-30'
    AND user_id IN (SELECT user_id FROM lookup_requests)
