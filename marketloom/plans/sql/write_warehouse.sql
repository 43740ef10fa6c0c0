SELECT 'customers_dim' AS table_name, count(*) AS row_count FROM shop_customers
UNION ALL SELECT 'sellers_dim', count(*) FROM shop_sellers
UNION ALL SELECT 'products_dim', count(*) FROM ${translate_categories}
UNION ALL SELECT 'geolocation_dim', count(*) FROM shop_geolocation
UNION ALL SELECT 'orders_fact', count(*) FROM shop_orders
UNION ALL SELECT 'order_items_fact', count(*) FROM shop_order_items
UNION ALL SELECT 'payments_fact', count(*) FROM shop_payments
UNION ALL SELECT 'reviews_fact', count(*) FROM shop_reviews
