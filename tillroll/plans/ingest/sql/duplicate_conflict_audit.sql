WITH {{arrivals}}
SELECT offered.arrival_id, transaction_id, kept.arrival_id AS kept_arrival_id,
    list_filter([
        if(offered.user_id IS DISTINCT FROM kept.user_id, 'user_id', NULL),
        if(offered.product_id IS DISTINCT FROM kept.product_id, 'product_id', NULL),
        if(offered.transaction_time IS DISTINCT FROM kept.transaction_time, 'transaction_time', NULL),
        if(offered.transaction_amount IS DISTINCT FROM kept.transaction_amount, 'transaction_amount', NULL)
    ], lambda name: name IS NOT NULL) AS changed_columns
FROM incoming_transactions AS offered
JOIN (FROM stored_transactions UNION ALL BY NAME FROM added) AS kept USING (transaction_id)
WHERE len(changed_columns) > 0
