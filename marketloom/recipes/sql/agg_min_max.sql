SELECT customer_id, min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase
FROM shop_orders
GROUP BY 1
