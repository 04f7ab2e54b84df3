-- From `payments` to `daily`, a row per user and active day, and `trend`, a row per day of the user's calendar.
daily AS (
    SELECT user_id, transaction_time::DATE AS spend_date, count(*) AS txn_count,
        coalesce(sum(transaction_amount), 0)::DECIMAL(20, 2) AS daily_total
    FROM payments
    WHERE user_id IS NOT NULL AND transaction_time IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT user_id, unnest(generate_series(min(spend_date), max(spend_date), INTERVAL 1 DAY))::DATE AS spend_date
    FROM daily GROUP BY user_id
),
trend AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY spend_date) - 1 AS age,
        sum(daily_total) OVER seven AS week_total, count(*) OVER seven AS week_days,
        avg(daily_total) OVER seven AS rolling_7d_avg
    FROM (
        SELECT user_id, spend_date, coalesce(daily_total, 0) AS daily_total
        FROM calendar LEFT JOIN daily USING (user_id, spend_date)
    )
    WINDOW seven AS (PARTITION BY user_id ORDER BY spend_date ROWS 6 PRECEDING)
)
