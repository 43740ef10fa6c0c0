SELECT 'orders_fact' AS table_name, 'undelivered_orders' AS check_name, '*' AS subject,
       count(*)::DOUBLE AS value, if(count(*) > 0, 'warning', 'info') AS severity
FROM shop_orders
WHERE order_delivered_customer_date IS NULL
