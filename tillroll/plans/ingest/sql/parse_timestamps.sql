WITH texts AS (FROM staged_rows),
{{typed}}
SELECT row_id, CASE
    WHEN transaction_time IS NOT NULL THEN 'ok'
    WHEN list_contains(bad_columns, 'timestamp') THEN 'invalid'
    ELSE 'missing'
    END AS status, transaction_time
FROM typed
