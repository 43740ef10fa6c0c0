SELECT count(DISTINCT customer_id) AS customers
FROM shop_orders
WHERE order_delivered_customer_date > order_estimated_delivery_date
