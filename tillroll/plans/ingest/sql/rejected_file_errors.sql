WITH {{line_texts}},
{{typed}},
numbered AS (SELECT line_id, 1 + row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS line_no FROM upload_lines)
SELECT file_id, fault, count(*) AS bad_lines, min(line_no) AS first_line_no, arg_min(line_text, line_id) AS first_line
FROM (SELECT *, unnest(if(malformed, ['malformed'], bad_columns)) AS fault FROM typed WHERE has_csv_suffix)
JOIN numbered USING (line_id)
GROUP BY file_id, fault
