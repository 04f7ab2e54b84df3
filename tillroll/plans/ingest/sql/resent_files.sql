WITH bodies AS (SELECT file_id, list(line_text ORDER BY line_id) AS body FROM upload_lines GROUP BY file_id)
SELECT file_id,
    first_value(file_id) OVER (PARTITION BY header_line, body ORDER BY received_at, file_id) AS original_file_id,
    coalesce(len(body), 0) AS line_count
FROM upload_files LEFT JOIN bodies USING (file_id)
QUALIFY file_id != original_file_id
