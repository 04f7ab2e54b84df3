WITH sales AS (FROM stored_transactions WHERE product_id IS NOT NULL AND transaction_amount IS NOT NULL),
top_users AS (
    SELECT product_id, user_id AS top_user_id FROM sales WHERE user_id IS NOT NULL GROUP BY product_id, user_id
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sum(transaction_amount) DESC, user_id) = 1
)
SELECT product_id, count(*) AS txn_count, sum(transaction_amount)::DECIMAL(20, 2) AS total_spend, {{summary_figures}},
    dense_rank() OVER (ORDER BY sum(transaction_amount) DESC) AS spend_rank,
    count(DISTINCT user_id) AS buyers, top_user_id
FROM sales LEFT JOIN top_users USING (product_id)
GROUP BY product_id, top_user_id
