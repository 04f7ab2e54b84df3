WITH {{arrivals}},
payments AS (FROM first_arrivals),
{{daily}}
SELECT user_id, spend_date, daily_total::DOUBLE AS daily_total, rolling_7d_avg FROM trend
