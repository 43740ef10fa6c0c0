WITH with_files AS ${orders_with_files},
caught_up AS (WITH shop_orders AS (SELECT * FROM with_files) SELECT * FROM ${merged_orders})
SELECT * FROM (
    WITH shop_orders AS (SELECT * FROM caught_up)
    SELECT 'orders_fact' AS output_name, count(*) AS row_count,
           sum(delivery_time_days)::DOUBLE AS total
    FROM ${order_features}
    UNION ALL SELECT 'validate_order_features', count(*), sum(value) FROM ${validate_order_features}
    UNION ALL SELECT * FROM ${export_reports}
)
