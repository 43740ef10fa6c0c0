SELECT order_id, order_item_id, (price + freight_value)::DECIMAL(19, 2) AS revenue
FROM shop_order_items
