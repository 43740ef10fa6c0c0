SELECT order_id, delivered_flag = 1 AS delivered, delivery_time_days::VARCHAR AS days_text
FROM ${order_features}
