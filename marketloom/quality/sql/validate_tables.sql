WITH repeats AS (
    SELECT 'orders_fact' AS table_name, 'order_id' AS subject,
           count(*) - count(DISTINCT [order_id]) AS surplus
    FROM shop_orders
    UNION ALL SELECT 'customers_dim', 'customer_id', count(*) - count(DISTINCT [customer_id])
    FROM shop_customers
    UNION ALL SELECT 'sellers_dim', 'seller_id', count(*) - count(DISTINCT [seller_id])
    FROM shop_sellers
)
SELECT * FROM ${missing_values} WHERE table_name IN (SELECT table_name FROM repeats)
UNION ALL
SELECT table_name, 'duplicate_rows', subject, surplus, if(surplus > 0, 'warning', 'info') FROM repeats
