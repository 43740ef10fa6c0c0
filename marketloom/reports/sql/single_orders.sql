SELECT order_id, max(customer_id) AS customer_id, max(order_purchase_timestamp) AS purchased,
       max(order_approved_at) AS approved, max(order_delivered_carrier_date) AS handed_over,
       max(order_delivered_customer_date) AS delivered,
       max(order_estimated_delivery_date) AS promised
FROM shop_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
