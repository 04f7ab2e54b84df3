-- From `payments` with a column `max_gap` to `runs`: the dated rows of users, with the number of their `run`.
runs AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY transaction_time) AS run
    FROM (
        SELECT *, coalesce(transaction_time > lag(transaction_time) OVER own + max_gap, true) AS opens
        FROM payments WHERE user_id IS NOT NULL AND transaction_time IS NOT NULL
        WINDOW own AS (PARTITION BY user_id ORDER BY transaction_time)
    )
)
