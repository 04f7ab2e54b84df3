SELECT request_id, asked.user_id, CASE
    WHEN start_date IS NULL OR end_date IS NULL OR start_date > end_date THEN 'bad_request'
    WHEN count(transaction_amount) = 0 THEN 'not_found'
    ELSE 'ok'
    END AS status, {{summary_figures}}
FROM (SELECT DISTINCT * FROM lookup_requests WHERE endpoint = 'summary') AS asked
LEFT JOIN stored_transactions AS paid
    ON paid.user_id = asked.user_id AND transaction_time::DATE BETWEEN start_date AND end_date
GROUP BY request_id, asked.user_id, start_date, end_date
