SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS month FROM shop_orders
