WITH ranks AS (
    SELECT user_id, sum(transaction_amount)::DECIMAL(20, 2) AS total_spend,
        dense_rank() OVER (ORDER BY sum(transaction_amount) DESC NULLS FIRST) AS whale_rank
    FROM stored_transactions GROUP BY user_id
),
shares AS (
    SELECT user_id, count(*) OVER downward AS users_at_or_above,
        sum(total_spend) OVER downward / sum(total_spend) OVER () AS cumulative_share
    FROM ranks WHERE user_id IS NOT NULL AND total_spend > 0
    WINDOW downward AS (ORDER BY total_spend DESC)
)
FROM ranks LEFT JOIN shares USING (user_id) WHERE user_id IS NOT NULL
