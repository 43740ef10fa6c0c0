SELECT *, try_strptime(text, '%Y-%m-%d %H:%M:%S') AS moment
FROM (
    SELECT file_name, line_no,
           unnest(regexp_extract_all(line_text, '[1-9]\d{3}-\d\d-\d\d \d\d:\d\d:\d\d')) AS text
    FROM shop_order_files
)
