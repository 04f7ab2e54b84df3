WITH RECURSIVE payments AS (FROM stored_transactions),
{{daily}},
filled AS MATERIALIZED (SELECT user_id, spend_date, daily_total, age FROM trend),
smoothed AS (
    SELECT user_id, spend_date, daily_total, daily_total::DOUBLE AS smoothed_spend FROM filled WHERE age = 0
    UNION ALL
    SELECT filled.user_id, filled.spend_date, filled.daily_total, 0.25 * filled.daily_total + 0.75 * smoothed_spend
    FROM smoothed JOIN filled ON filled.user_id = smoothed.user_id AND filled.spend_date = smoothed.spend_date + 1
)
FROM smoothed
