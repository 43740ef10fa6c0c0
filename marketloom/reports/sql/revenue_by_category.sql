SELECT product_category_name_english AS category, sum(price + freight_value)::DOUBLE AS total_revenue
FROM shop_order_items JOIN ${translate_categories} p USING (product_id)
GROUP BY 1
ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
LIMIT 20
