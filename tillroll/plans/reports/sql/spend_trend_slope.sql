WITH payments AS (FROM stored_transactions),
{{daily}},
fits AS (
    SELECT user_id, count(*) AS calendar_days,
        10000 * (count(*) * sum(age * cents) - sum(age) * sum(cents)) AS dividend,
        nullif(count(*) * sum(age * age) - sum(age) * sum(age), 0) AS divisor
    FROM (SELECT *, (daily_total * 100)::HUGEINT AS cents FROM trend) GROUP BY user_id
)
SELECT user_id, calendar_days, sign(dividend) * ((2 * abs(dividend) + divisor) // (2 * divisor)) / 1e6 AS slope
FROM fits
