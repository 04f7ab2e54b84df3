WITH {{complete}}
SELECT user_id, {{summary_figures}}
FROM complete
WHERE transaction_time::DATE BETWEEN DATE '2025-04-01' AND DATE '2025-09-30'
GROUP BY user_id
