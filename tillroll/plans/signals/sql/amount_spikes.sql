WITH {{complete}},
histories AS (
    SELECT *, count(*) OVER earlier AS n, sum(x) OVER earlier AS s, sum(x * x) OVER earlier AS q
    FROM (SELECT *, (transaction_amount * 100)::HUGEINT AS x FROM complete)
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY epoch_us(transaction_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT transaction_id, user_id, transaction_amount,
    n AS prior_count, s / n / 100 AS prior_mean, sqrt(n * q - s * s) / n / 100 AS prior_stddev
FROM histories
WHERE n >= 10 AND n * x > s AND (n * x - s) * (n * x - s) > 9 * (n * q - s * s)
