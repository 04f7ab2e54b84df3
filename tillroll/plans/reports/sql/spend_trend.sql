WITH payments AS (FROM stored_transactions),
{{daily}}
SELECT user_id, spend_date, daily_total::DOUBLE AS daily_total, rolling_7d_avg FROM trend
