WITH texts AS (FROM staged_rows),
{{typed}}
SELECT row_id, transaction_id, user_id, product_id FROM typed
