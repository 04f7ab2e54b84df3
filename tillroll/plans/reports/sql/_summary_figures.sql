max(transaction_amount)::DOUBLE AS max_transaction,
min(transaction_amount)::DOUBLE AS min_transaction,
avg(transaction_amount) AS mean_transaction
