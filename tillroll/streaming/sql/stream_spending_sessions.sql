WITH {{arrivals}},
payments AS (SELECT *, INTERVAL 30 MINUTE AS max_gap FROM first_arrivals),
{{runs}}
SELECT user_id, min(transaction_time) AS session_start, max(transaction_time) AS session_end, count(*) AS txn_count,
    coalesce(sum(transaction_amount), 0)::DECIMAL(20, 2) AS total_amount
FROM runs GROUP BY user_id, run
