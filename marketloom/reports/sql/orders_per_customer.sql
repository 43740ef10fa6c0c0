SELECT customer_id, count(order_id) AS order_count FROM shop_orders GROUP BY customer_id
