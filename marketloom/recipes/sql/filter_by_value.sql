SELECT * FROM ${order_features} WHERE order_delivered_customer_date IS NULL
