WITH {{headers}}
SELECT file_id, has_csv_suffix, missing_columns, extra_columns,
    (SELECT count(*) FROM upload_lines WHERE file_id = headers.file_id AND line_text NOT SIMILAR TO ' *') AS data_lines,
    has_csv_suffix AND has_layout AS admitted
FROM headers
