SELECT count(*) AS items, sum(price + freight_value)::DECIMAL(29, 2) AS revenue FROM shop_order_items
