WITH payments AS (
    FROM stored_transactions
    JOIN (SELECT last_day(make_date(2025, month, 1)) AS edition FROM range(1, 13) AS months (month))
        ON transaction_time::DATE <= edition
),
{{profiles}}
SELECT * RENAME (edition AS as_of_date) FROM profiles
