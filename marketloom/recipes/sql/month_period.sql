SELECT order_id, date_trunc('month', order_purchase_timestamp)::DATE AS month FROM shop_orders
