WITH payments AS (FROM stored_transactions),
{{daily}},
compared AS (SELECT *, lag(week_total) OVER (PARTITION BY user_id ORDER BY spend_date) AS prior_week FROM trend)
SELECT user_id, spend_date, daily_total, prior_week / 7 AS prior_7d_avg
FROM compared WHERE age >= 7 AND prior_week > 0 AND 7 * daily_total > 10 * prior_week
