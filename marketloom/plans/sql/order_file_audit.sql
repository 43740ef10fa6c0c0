WITH per_file AS (
    SELECT file_name, coalesce(any_value(names), []) AS found,
           ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp',
            'order_approved_at', 'order_delivered_carrier_date', 'order_delivered_customer_date',
            'order_estimated_delivery_date'] AS expected,
           count(*) - 1 AS data_lines,
           count(*) FILTER (outcome = 'accepted') AS accepted_lines,
           count(*) FILTER (outcome = 'skipped') AS skipped_lines,
           count(*) FILTER (outcome = 'rejected') AS rejected_lines,
           coalesce(sum(bad_times), 0)::BIGINT AS bad_times
    FROM ${classified_lines} l LEFT JOIN ${ingest_order_files} o USING (file_name, line_no)
    GROUP BY file_name
)
SELECT * EXCLUDE (found, expected),
       coalesce(array_to_string(
           list_sort([c FOR c IN expected IF NOT list_contains(found, c)]), ','
       ), '') AS missing_columns,
       coalesce(array_to_string(
           list_sort([c FOR c IN list_distinct(found) IF NOT list_contains(expected, c)]), ','
       ), '') AS extra_columns
FROM per_file
