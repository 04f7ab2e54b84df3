SELECT transaction_id, concat(
    transaction_id, ',', user_id, ',', product_id, ',',
    strftime(transaction_time, '%Y-%m-%d %H:%M:%S.%f'), ',', transaction_amount
) AS csv_line
FROM stored_transactions
