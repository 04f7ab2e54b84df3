WITH payments AS (FROM stored_transactions),
{{daily}},
series AS (
    SELECT user_id, list(
        {'spend_date': spend_date, 'daily_total': daily_total::DOUBLE, 'rolling_7d_avg': rolling_7d_avg}
        ORDER BY spend_date
    ) AS entries
    FROM trend GROUP BY user_id
)
SELECT request_id, user_id, if(entries IS NULL, 'not_found', 'ok') AS status, coalesce(entries, []) AS trend
FROM (SELECT DISTINCT * FROM lookup_requests WHERE endpoint IN ('spend-trend', 'dashboard'))
LEFT JOIN series USING (user_id)
