WITH texts AS (FROM staged_rows),
{{typed}}
SELECT row_id, CASE
    WHEN transaction_amount IS NOT NULL THEN 'ok'
    WHEN list_contains(bad_columns, 'transaction_amount') THEN 'invalid'
    ELSE 'missing'
    END AS status, transaction_amount
FROM typed
