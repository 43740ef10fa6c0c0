SELECT * EXCLUDE (column_name) FROM ${numeric_summary_stats} WHERE column_name = 'freight_value'
