SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
       count(DISTINCT order_id) AS total_orders,
       count(order_delivered_customer_date) AS delivered_orders
FROM shop_orders
GROUP BY 1
ORDER BY 1 NULLS FIRST
