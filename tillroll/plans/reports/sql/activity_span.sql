WITH payments AS (FROM stored_transactions),
{{daily}},
runs AS (
    SELECT user_id, spend_date,
        spend_date - (row_number() OVER own)::INT AS run, spend_date - lag(spend_date) OVER own - 1 AS silence
    FROM daily WINDOW own AS (PARTITION BY user_id ORDER BY spend_date)
)
SELECT user_id, min(spend_date) AS first_day, max(spend_date) AS last_day, count(*) AS active_days,
    max(run_length) AS longest_streak, coalesce(max(silence), 0) AS longest_silence
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, run) AS run_length FROM runs)
GROUP BY user_id
