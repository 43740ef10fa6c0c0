SELECT product_id, sum(price + freight_value) AS revenue
FROM shop_order_items
WHERE product_id IS NOT NULL AND price + freight_value IS NOT NULL
GROUP BY product_id
