WITH placed AS (
    SELECT *, date_trunc('month', transaction_time)::DATE AS activity_month,
        min(date_trunc('month', transaction_time)::DATE) OVER (PARTITION BY user_id) AS cohort_month
    FROM stored_transactions WHERE user_id IS NOT NULL AND transaction_time IS NOT NULL
),
calendar AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_users,
        unnest(generate_series(cohort_month, (SELECT max(activity_month) FROM placed), INTERVAL 1 MONTH))::DATE
            AS activity_month
    FROM placed GROUP BY cohort_month
)
SELECT cohort_month, activity_month, cohort_users, count(DISTINCT user_id) AS active_users,
    active_users / cohort_users AS retention, coalesce(sum(transaction_amount), 0)::DECIMAL(20, 2) AS total_spend
FROM calendar LEFT JOIN placed USING (cohort_month, activity_month)
GROUP BY cohort_month, activity_month, cohort_users
