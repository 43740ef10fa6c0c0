SELECT product_id, stddev_samp(price) AS price_std FROM shop_order_items GROUP BY 1
