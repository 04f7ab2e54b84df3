WITH {{arrivals}},
published AS (
    WITH payments AS (FROM stored_transactions),
    {{daily}}
    FROM trend
),
restated AS (
    WITH payments AS (FROM merged),
    {{daily}}
    FROM trend
)
SELECT user_id, spend_date, published.daily_total AS old_total, restated.daily_total AS new_total,
    published.rolling_7d_avg AS old_7d_avg, restated.rolling_7d_avg AS new_7d_avg
FROM published JOIN restated USING (user_id, spend_date)
WHERE old_total != new_total OR published.week_total * restated.week_days != restated.week_total * published.week_days
