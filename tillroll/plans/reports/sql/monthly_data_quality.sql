WITH labelled AS (
    SELECT *, coalesce(strftime(transaction_time, '%Y-%m'), 'undated') AS month_label FROM stored_transactions
)
SELECT month_label, count(*) AS row_count,
    count(*) - count(user_id) AS null_users,
    count(*) - count(product_id) AS null_products,
    count(*) - count(transaction_amount) AS null_amounts,
    count(*) FILTER (transaction_amount = 0) AS zero_amounts,
    count(*) FILTER (transaction_amount < 0) AS negative_amounts,
    count(DISTINCT user_id) AS distinct_users, count(DISTINCT product_id) AS distinct_products,
    max(user_rows) AS top_user_rows
FROM (SELECT *, count(user_id) OVER (PARTITION BY month_label, user_id) AS user_rows FROM labelled)
GROUP BY month_label
