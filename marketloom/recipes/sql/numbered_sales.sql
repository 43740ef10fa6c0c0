SELECT row_number() OVER () AS sale, order_id, product_id, seller_id,
       (price + freight_value)::DECIMAL(19, 2) AS revenue
FROM shop_order_items
