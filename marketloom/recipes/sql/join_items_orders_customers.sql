SELECT order_id, product_id, seller_id, revenue, customer_state, count(*) AS matches
FROM ${numbered_sales} i JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
GROUP BY sale, 1, 2, 3, 4, 5
