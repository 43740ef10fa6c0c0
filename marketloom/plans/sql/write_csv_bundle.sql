SELECT regexp_replace(table_name, '_(dim|fact)', '_clean') AS table_name, row_count
FROM ${write_warehouse}
