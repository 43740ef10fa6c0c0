SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id,
       strftime(o.purchased, '%Y-%m') AS purchase_month, o.customer_id, c.customer_state,
       s.seller_state, p.category, (i.price + i.freight_value)::DECIMAL(19, 2) AS item_revenue
FROM shop_order_items i
LEFT JOIN ${single_orders} o ON i.order_id = o.order_id
LEFT JOIN ${single_customers} c ON o.customer_id = c.customer_id
LEFT JOIN ${single_sellers} s ON i.seller_id = s.seller_id
LEFT JOIN ${product_categories} p ON i.product_id = p.product_id
