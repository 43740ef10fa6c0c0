WITH lines AS ${ingest_order_files}
SELECT o.* FROM shop_orders o ANTI JOIN lines l ON o.order_id = l.order_id
UNION ALL
SELECT * EXCLUDE (file_name, line_no, bad_times)
FROM lines
QUALIFY order_id IS NULL
     OR row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1
