SELECT order_purchase_timestamp::DATE AS purchase_date, count(DISTINCT order_id) AS placed_orders,
       count(DISTINCT order_id) FILTER (approved_flag = 1) AS approved_orders,
       count(DISTINCT order_id) FILTER (delivered_flag = 1) AS delivered_orders,
       count(DISTINCT order_id) FILTER (late_delivery_flag = 1) AS late_orders
FROM ${order_features}
WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
GROUP BY 1
