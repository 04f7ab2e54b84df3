WITH {{uploaded}},
payments AS (
    SELECT *, 1 AS edition FROM stored_transactions
    UNION ALL SELECT * EXCLUDE (file_id), 1 FROM uploaded ANTI JOIN stored_transactions USING (transaction_id)
),
{{profiles}},
{{daily}},
means AS (
    SELECT user_id, avg(transaction_amount) AS mean_transaction
    FROM payments WHERE transaction_time::DATE BETWEEN DATE '2026-01-01' AND DATE '2026-01-31' GROUP BY user_id
),
last_days AS (FROM trend QUALIFY spend_date = max(spend_date) OVER (PARTITION BY user_id))
SELECT user_id, mean_transaction, total_lifetime_spend, global_whale_rank, spend_date AS last_day, rolling_7d_avg
FROM profiles LEFT JOIN means USING (user_id) LEFT JOIN last_days USING (user_id)
