WITH {{arrivals}}
SELECT user_id, count(*) AS txn_count,
    count(*) FILTER (transaction_id IN (SELECT transaction_id FROM added)) AS appended_count,
    {{summary_figures}}
FROM merged
WHERE user_id IS NOT NULL AND transaction_amount IS NOT NULL
    AND transaction_time::DATE BETWEEN DATE '2025-12-15' AND DATE '2026-01-15'
GROUP BY user_id
