SELECT order_id, product_id, seller_id, revenue,
       strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*) AS matches
FROM ${numbered_sales} i JOIN shop_orders USING (order_id)
GROUP BY sale, 1, 2, 3, 4, 5
