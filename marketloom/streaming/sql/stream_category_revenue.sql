SELECT category, count(*) AS items, sum(price + freight_value)::DOUBLE AS total_revenue
FROM shop_order_items LEFT JOIN ${product_categories} p USING (product_id)
GROUP BY category
