-- `texts`: the five fields of every non-blank line under a usable header.
{{headers}},
texts AS (
    SELECT line_id, file_id, line_text, has_csv_suffix, received_at,
        fields IS NULL OR len(fields) > 5 AS malformed,
        if(malformed, NULL, list_transform(fields, lambda field: if(field IN {{null_markers}}, NULL, field))) AS given,
        given[list_position(names, 'transaction_id')] AS key_text,
        given[list_position(names, 'user_id')] AS user_text,
        given[list_position(names, 'product_id')] AS product_text,
        given[list_position(names, 'timestamp')] AS time_text,
        given[list_position(names, 'transaction_amount')] AS amount_text
    FROM (SELECT *, {{fields}} AS fields FROM (SELECT *, line_text AS line FROM upload_lines))
    JOIN headers USING (file_id)
    WHERE has_layout AND line NOT SIMILAR TO ' *'
)
