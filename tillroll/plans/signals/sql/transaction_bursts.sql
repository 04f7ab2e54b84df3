WITH payments AS (SELECT *, INTERVAL 60 SECOND AS max_gap FROM stored_transactions),
{{runs}}
SELECT user_id, min(transaction_time) AS burst_start, max(transaction_time) AS burst_end, count(*) AS txn_count,
    coalesce(sum(transaction_amount), 0)::DECIMAL(20, 2) AS total_amount, count(DISTINCT product_id) AS products
FROM runs GROUP BY user_id, run HAVING count(*) >= 3
