SELECT user_id, len(amounts) AS amount_count,
    amounts[(amount_count + 1) // 2] AS median_amount,
    amounts[(amount_count * 95 + 99) // 100] AS p95_amount,
    deviations[(amount_count + 1) // 2]::DECIMAL(11, 2) AS median_deviation
FROM (
    SELECT user_id, list_sort(list(transaction_amount)) AS amounts,
        list_sort(list(abs(transaction_amount - middle))) AS deviations
    FROM (
        SELECT *, quantile_disc(transaction_amount, 0.5) OVER (PARTITION BY user_id) AS middle
        FROM stored_transactions WHERE user_id IS NOT NULL AND transaction_amount IS NOT NULL
    )
    GROUP BY user_id
)
