CASE WHEN line SIMILAR TO '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*' THEN list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
    lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
) END
