-- `first_arrivals`: the first incoming row of each key; `added`: those whose key is not stored.
first_arrivals AS (
    FROM incoming_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_id) = 1
),
added AS (FROM first_arrivals ANTI JOIN stored_transactions USING (transaction_id)),
merged AS (
    FROM stored_transactions
    UNION ALL SELECT transaction_id, user_id, product_id, transaction_time, transaction_amount FROM added
)
