SELECT count(DISTINCT order_id) AS placed_orders,
       sum((order_approved_at IS NOT NULL)::INT)::BIGINT AS approved_orders,
       sum((order_delivered_customer_date IS NOT NULL)::INT)::BIGINT AS delivered_orders
FROM shop_orders
