WITH texts AS (FROM staged_rows),
{{typed}}
SELECT row_id, len(bad_columns) = 0 AS is_valid, bad_columns FROM typed
