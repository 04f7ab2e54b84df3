-- `headers`: every upload with the names in its header, and those that are missing or extra.
headers AS (
    SELECT *,
        ['transaction_id', 'user_id', 'product_id', 'timestamp', 'transaction_amount'] AS five,
        list_filter(five, lambda name: NOT list_contains(names, name)) AS missing_columns,
        list_filter(names, lambda name, place: NOT list_contains(five, name) OR list_position(names, name) < place)
            AS extra_columns,
        len(missing_columns) + len(extra_columns) = 0 AS has_layout,
        suffix(file_name, '.csv') AS has_csv_suffix
    FROM (
        SELECT * EXCLUDE (line), coalesce(CASE WHEN line NOT SIMILAR TO ' *' THEN {{fields}} END, []) AS names
        FROM (SELECT *, regexp_replace(header_line, '^\x{FEFF}', '') AS line FROM upload_files)
    )
)
