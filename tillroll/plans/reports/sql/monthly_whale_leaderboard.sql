WITH {{complete}},
ranks AS (
    SELECT month_start, user_id, sum(transaction_amount)::DECIMAL(20, 2) AS month_total,
        dense_rank() OVER (PARTITION BY month_start ORDER BY sum(transaction_amount) DESC) AS month_rank
    FROM complete GROUP BY month_start, user_id
)
SELECT ranks.*, earlier.month_rank AS previous_rank
FROM ranks
LEFT JOIN ranks AS earlier
    ON earlier.user_id = ranks.user_id AND earlier.month_start + INTERVAL 1 MONTH = ranks.month_start
WHERE ranks.month_rank <= 10
