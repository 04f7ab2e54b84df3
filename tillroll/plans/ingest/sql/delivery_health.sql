WITH {{arrivals}},
ages AS (SELECT arrival_id, true AS inserted, arrived_at::DATE - transaction_time::DATE AS age FROM added)
SELECT batch_id, min(arrived_at) AS arrived_at, count(*) AS rows_read,
    count(inserted) AS rows_inserted, count(*) - count(inserted) AS rows_skipped,
    count(inserted) - count(age) AS undated_rows,
    count(*) FILTER (age > 1) AS late_rows, count(*) FILTER (age < 0) AS future_rows, max(age) AS max_age_days
FROM incoming_transactions LEFT JOIN ages USING (arrival_id)
GROUP BY batch_id
