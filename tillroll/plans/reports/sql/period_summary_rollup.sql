WITH {{complete}}
SELECT ['user_month', 'user', 'month', 'all'][grouping(user_id, month_start) + 1] AS grain, user_id, month_start,
    count(*) AS txn_count, sum(transaction_amount)::DECIMAL(20, 2) AS total_spend, {{summary_figures}}
FROM complete
GROUP BY CUBE (user_id, month_start)
HAVING count(*) > 0
