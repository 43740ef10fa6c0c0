SELECT * FROM ${validate_tables}
UNION ALL SELECT * FROM ${validate_order_features}
UNION ALL SELECT * FROM ${undelivered_count}
UNION ALL SELECT table_name, 'row_count', '*', row_count, 'info' FROM ${write_warehouse}
