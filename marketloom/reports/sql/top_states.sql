SELECT customer_state AS state, sum(price + freight_value)::DOUBLE AS total_revenue
FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
GROUP BY 1
ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
LIMIT 10
