WITH payments AS (FROM stored_transactions),
{{daily}}
SELECT user_id, 'Daily spend: User ' || user_id AS title,
    list(spend_date ORDER BY spend_date) AS dates,
    list(daily_total::DOUBLE ORDER BY spend_date) AS daily_totals,
    list(rolling_7d_avg ORDER BY spend_date) AS rolling_avgs
FROM trend GROUP BY user_id
