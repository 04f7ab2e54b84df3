WITH RECURSIVE kept AS (
    SELECT user_id, 0::BIGINT AS removals, (transaction_amount * 100)::HUGEINT AS x
    FROM stored_transactions WHERE user_id IS NOT NULL AND transaction_amount IS NOT NULL
    UNION ALL
    SELECT user_id, removals + 1, x
    FROM (
        SELECT *, count(*) OVER own AS n, sum(x) OVER own AS s, sum(x * x) OVER own AS q
        FROM kept WINDOW own AS (PARTITION BY user_id)
    )
    WHERE (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)
    QUALIFY count(*) OVER (PARTITION BY user_id) < n
)
SELECT user_id, n AS kept_count, max(n) OVER (PARTITION BY user_id) - n AS removed_count, removals AS rounds,
    s / n / 100 AS usual_mean, if(s = 0, 0, sqrt(n * q - s * s) / s) AS usual_volatility
FROM (SELECT user_id, removals, count(*) AS n, sum(x) AS s, sum(x * x) AS q FROM kept GROUP BY ALL)
QUALIFY removals = max(removals) OVER (PARTITION BY user_id)
