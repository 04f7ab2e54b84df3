WITH {{arrivals}}
SELECT request_id,
    count(transaction_amount) FILTER (arrived_at IS NULL OR arrived_at <= requested_at) AS count_then,
    avg(transaction_amount) FILTER (arrived_at IS NULL OR arrived_at <= requested_at) AS mean_then,
    count(transaction_amount) AS count_final, avg(transaction_amount) AS mean_final
FROM (SELECT DISTINCT * FROM lookup_requests WHERE endpoint = 'summary' AND start_date <= end_date) AS asked
LEFT JOIN (FROM stored_transactions UNION ALL BY NAME FROM added) AS paid
    ON paid.user_id = asked.user_id AND transaction_time::DATE BETWEEN start_date AND end_date
GROUP BY request_id
