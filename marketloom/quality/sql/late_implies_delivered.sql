SELECT 'orders_transformed' AS table_name, 'late_not_delivered' AS check_name, '*' AS subject,
       count(*)::DOUBLE AS value, if(count(*) > 0, 'warning', 'info') AS severity
FROM ${order_features}
WHERE late_delivery_flag > delivered_flag
