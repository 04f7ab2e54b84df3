WITH texts AS (FROM staged_rows),
{{typed}}
SELECT row_id, CASE
    WHEN transaction_id IN (SELECT transaction_id FROM stored_transactions) THEN 'already_stored'
    WHEN row_id > min(row_id) OVER (PARTITION BY transaction_id) THEN 'repeat'
    ELSE 'inserted'
    END AS outcome, transaction_id, user_id, product_id, transaction_time, transaction_amount
FROM typed WHERE len(bad_columns) = 0
UNION ALL BY NAME
SELECT row_id, 'quarantined' AS outcome FROM typed WHERE len(bad_columns) > 0
