SELECT column_name, value, count(*) AS count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_pct
FROM (
    SELECT 'order_status' AS column_name, order_status AS value FROM shop_orders
    UNION ALL SELECT 'payment_type', payment_type FROM shop_payments
    UNION ALL SELECT 'customer_state', customer_state FROM shop_customers
    UNION ALL SELECT 'customer_city', customer_city FROM shop_customers
    UNION ALL SELECT 'seller_state', seller_state FROM shop_sellers
    UNION ALL SELECT 'product_category_name', product_category_name FROM shop_products
)
GROUP BY column_name, value
