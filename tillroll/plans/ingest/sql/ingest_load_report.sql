WITH {{uploaded}},
line_counts AS (
    SELECT file_id, count(*) AS line_count, count(*) FILTER (len(bad_columns) > 0) AS bad_lines,
        flatten(list(if(malformed, ['malformed'], bad_columns))) AS faults
    FROM typed GROUP BY file_id
),
inserts AS (
    SELECT file_id, count(*) AS insert_count
    FROM uploaded ANTI JOIN stored_transactions USING (transaction_id) GROUP BY file_id
)
SELECT file_id, file_name, status,
    if(status = 'loaded', coalesce(line_count, 0), 0) AS rows_read,
    coalesce(insert_count, 0) AS rows_inserted,
    rows_read - rows_inserted AS rows_skipped,
    CASE status
        WHEN 'wrong_suffix' THEN 'the name does not end in .csv'
        WHEN 'missing_columns' THEN 'missing required columns: ' || array_to_string(missing_columns, ', ')
        WHEN 'extra_columns' THEN 'unexpected or repeated columns: ' || to_json(extra_columns)::VARCHAR
        WHEN 'invalid_rows' THEN bad_lines || ' line(s) at fault: '
            || array_to_string(list_filter(five || ['malformed'], lambda name: list_contains(faults, name)), ', ')
    END AS error
FROM statuses
JOIN headers USING (file_id, file_name)
LEFT JOIN line_counts USING (file_id)
LEFT JOIN inserts USING (file_id)
