{{purchases}},
pairs AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS match_count,
        min(least(a.transaction_time, b.transaction_time)) AS first_time,
        max(greatest(a.transaction_time, b.transaction_time)) AS last_time
    FROM purchases AS a JOIN purchases AS b USING (product_id, transaction_amount)
    WHERE a.user_id < b.user_id AND abs(a.micros - b.micros) <= 60000000
    GROUP BY ALL HAVING count(*) >= 2
),
arcs AS MATERIALIZED (
    SELECT user_a AS user_id, user_b AS neighbour FROM pairs UNION ALL SELECT user_b, user_a FROM pairs
)
