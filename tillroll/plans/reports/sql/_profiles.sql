-- From `payments` to `profiles`, for each value of the column `edition` apart.
sums AS (
    SELECT edition, user_id, count(cents) AS n, sum(cents) AS s, sum(cents * cents) AS q,
        max(cents) AS largest, min(gap) AS gap
    FROM (
        SELECT *, (transaction_amount * 100)::HUGEINT AS cents, epoch_us(transaction_time)
            - lag(epoch_us(transaction_time)) OVER (PARTITION BY edition, user_id ORDER BY transaction_time) AS gap
        FROM payments
    )
    GROUP BY edition, user_id
),
profiles AS (
    SELECT edition, user_id,
        dense_rank() OVER (PARTITION BY edition ORDER BY s DESC NULLS FIRST) AS global_whale_rank,
        if(s = 0, 0, sign(s) * (k + (40000 * (n * q - s * s) >= (2 * k + 1) * (2 * k + 1) * s * s)::INT)) / 100
            AS spending_volatility_index,
        s / 100 AS total_lifetime_spend,
        largest / 100 AS max_single_transaction_spike,
        nullif((gap + 300000) // 600000, 0) / 100 AS shortest_time_between_transactions_mins
    FROM (SELECT *, floor(100 * sqrt(n * q - s * s) / nullif(abs(s), 0))::HUGEINT AS k FROM sums)
    QUALIFY user_id IS NOT NULL
)
