SELECT seller_id, count(DISTINCT product_id) AS products FROM shop_order_items GROUP BY 1
