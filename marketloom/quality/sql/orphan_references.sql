WITH links (table_name, column_name) AS (
    VALUES ('shop_orders', 'customer_id'), ('shop_order_items', 'order_id'),
           ('shop_payments', 'order_id'), ('shop_reviews', 'order_id'),
           ('shop_order_items', 'product_id'), ('shop_order_items', 'seller_id')
), uses (table_name, column_name, id, used) AS (
    SELECT 'shop_orders', 'customer_id', customer_id, 1 FROM shop_orders
    UNION ALL SELECT 'shop_order_items', 'order_id', order_id, 1 FROM shop_order_items
    UNION ALL SELECT 'shop_payments', 'order_id', order_id, 1 FROM shop_payments
    UNION ALL SELECT 'shop_reviews', 'order_id', order_id, 1 FROM shop_reviews
    UNION ALL SELECT 'shop_order_items', 'product_id', product_id, 1 FROM shop_order_items
    UNION ALL SELECT 'shop_order_items', 'seller_id', seller_id, 1 FROM shop_order_items
), targets (column_name, id, entries) AS (
    SELECT 'customer_id', customer_id, count(*) FROM shop_customers GROUP BY 2
    UNION ALL SELECT 'order_id', order_id, count(*) FROM shop_orders GROUP BY 2
    UNION ALL SELECT 'product_id', product_id, count(*) FROM shop_products GROUP BY 2
    UNION ALL SELECT 'seller_id', seller_id, count(*) FROM shop_sellers GROUP BY 2
)
SELECT table_name, column_name, count(used) AS row_count, count(used) - count(id) AS null_rows,
       count(id) FILTER (entries IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (entries IS NULL) AS orphan_ids,
       count(id) FILTER (entries > 1) AS multiplied_rows
FROM links LEFT JOIN uses USING (table_name, column_name) LEFT JOIN targets USING (column_name, id)
GROUP BY table_name, column_name
