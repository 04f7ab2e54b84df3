WITH {{arrivals}}
SELECT transaction_id, user_id, product_id, transaction_time, transaction_amount, arrival_id FROM added
