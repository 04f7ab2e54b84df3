SELECT user_id, count(gap) AS gap_count, count(*) FILTER (gap <= 60000000) AS rapid_gaps,
    min(gap) / 60e6 AS shortest_gap_mins, median(gap) / 60e6 AS median_gap_mins, max(gap) / 60e6 AS longest_gap_mins
FROM (
    SELECT user_id, epoch_us(transaction_time)
        - lag(epoch_us(transaction_time)) OVER (PARTITION BY user_id ORDER BY transaction_time) AS gap
    FROM stored_transactions WHERE user_id IS NOT NULL
)
GROUP BY user_id
