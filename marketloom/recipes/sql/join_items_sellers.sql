SELECT order_id, product_id, seller_id, revenue, count(*) AS matches
FROM ${numbered_sales} i JOIN shop_sellers USING (seller_id)
GROUP BY sale, 1, 2, 3, 4
