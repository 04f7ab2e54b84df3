WITH {{complete}}
SELECT user_id, month_start, count(*) AS txn_count, {{summary_figures}}
FROM complete GROUP BY user_id, month_start
