SELECT * FROM ${order_features}
WHERE order_delivered_customer_date IS NOT NULL AND order_approved_at IS NULL
