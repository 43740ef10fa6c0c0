SELECT order_status, avg(delivery_time_days) AS avg_days, avg(100 * late_delivery_flag) AS late_pct
FROM ${order_features}
GROUP BY 1
