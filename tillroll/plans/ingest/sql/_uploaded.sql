-- `statuses` of all uploads, and `uploaded`: the first row of each key in the files that load.
{{line_texts}},
{{typed}},
statuses AS (
    SELECT file_id, file_name, CASE
        WHEN NOT has_csv_suffix THEN 'wrong_suffix'
        WHEN len(missing_columns) > 0 THEN 'missing_columns'
        WHEN len(extra_columns) > 0 THEN 'extra_columns'
        WHEN file_id IN (SELECT file_id FROM typed WHERE len(bad_columns) > 0) THEN 'invalid_rows'
        ELSE 'loaded'
        END AS status
    FROM headers
),
uploaded AS (
    SELECT transaction_id, user_id, product_id, transaction_time, transaction_amount, file_id
    FROM typed JOIN statuses USING (file_id)
    WHERE status = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, file_id, line_id) = 1
)
