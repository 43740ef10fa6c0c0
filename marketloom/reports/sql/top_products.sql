SELECT product_id, product_category_name_english AS category,
       sum(price + freight_value)::DOUBLE AS total_revenue, count(DISTINCT order_id) AS num_orders
FROM shop_order_items JOIN ${translate_categories} p USING (product_id)
GROUP BY 1, 2
ORDER BY 3 DESC NULLS LAST, 1, 2 NULLS FIRST
LIMIT 10
