SELECT order_id, sum(price + freight_value)::DECIMAL(29, 2) AS revenue
FROM shop_order_items
WHERE order_id IS NOT NULL
GROUP BY order_id
ORDER BY 2 DESC NULLS LAST, 1
LIMIT 10
