WITH payments AS (SELECT * REPLACE (0 AS user_id) FROM stored_transactions),
{{daily}},
visits AS (SELECT DISTINCT user_id AS visitor, transaction_time::DATE AS visit_day FROM stored_transactions)
SELECT spend_date, coalesce(txn_count, 0) AS txn_count, trend.daily_total, rolling_7d_avg,
    count(DISTINCT visitor) FILTER (visit_day = spend_date) AS active_users, count(DISTINCT visitor) AS active_users_7d
FROM trend
LEFT JOIN daily USING (spend_date)
LEFT JOIN visits ON visit_day BETWEEN spend_date - 6 AND spend_date
GROUP BY ALL
