SELECT customer_state, count(DISTINCT order_id) AS total_orders,
       round(100 * sum(delivery_time_days) / count(*)) / 100 AS avg_delivery_days,
       round(10000 * sum(late_delivery_flag) / count(*)) / 100 AS pct_late
FROM ${order_features} o JOIN shop_customers USING (customer_id)
WHERE order_delivered_customer_date IS NOT NULL
GROUP BY 1
ORDER BY 3, 1 NULLS FIRST
