WITH {{purchases}},
gaps AS (
    SELECT *, paid_on - lag(paid_on) OVER (alike ORDER BY paid_on) AS period_days,
        count(*) OVER alike AS payment_days, min(paid_on) OVER alike AS first_day, max(paid_on) OVER alike AS last_day
    FROM (SELECT DISTINCT user_id, product_id, transaction_amount, transaction_time::DATE AS paid_on FROM purchases)
    WINDOW alike AS (PARTITION BY user_id, product_id, transaction_amount)
)
SELECT user_id, product_id, transaction_amount, payment_days, first_day, last_day, period_days
FROM gaps
WHERE payment_days >= 4 AND period_days IS NOT NULL
GROUP BY ALL HAVING 4 * count(*) >= 3 * (payment_days - 1)
