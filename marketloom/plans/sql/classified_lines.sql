WITH split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               CASE WHEN f[1] = '"' THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END
               FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
           ] END AS fields
    FROM shop_order_files
)
SELECT file_name, line_no, fields, first(fields) OVER w AS names,
       CASE WHEN line_no = first(line_no) OVER w THEN 'header'
            WHEN line_text = '' OR line_text = first(line_text) OVER w THEN 'skipped'
            WHEN len(fields) = len(first(fields) OVER w) THEN 'accepted'
            ELSE 'rejected' END AS outcome
FROM split
WINDOW w AS (PARTITION BY file_name ORDER BY line_no)
