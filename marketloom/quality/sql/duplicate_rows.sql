WITH keyed AS (
    SELECT 'shop_orders' AS table_name, count(*) AS copies, count(DISTINCT t) AS versions
    FROM shop_orders t GROUP BY order_id
    UNION ALL SELECT 'shop_order_items', count(*), count(DISTINCT t)
    FROM shop_order_items t GROUP BY order_id, order_item_id
    UNION ALL SELECT 'shop_payments', count(*), count(DISTINCT t)
    FROM shop_payments t GROUP BY order_id, payment_sequential
    UNION ALL SELECT 'shop_reviews', count(*), count(DISTINCT t)
    FROM shop_reviews t GROUP BY review_id
    UNION ALL SELECT 'shop_customers', count(*), count(DISTINCT t)
    FROM shop_customers t GROUP BY customer_id
    UNION ALL SELECT 'shop_sellers', count(*), count(DISTINCT t)
    FROM shop_sellers t GROUP BY seller_id
    UNION ALL SELECT 'shop_products', count(*), count(DISTINCT t)
    FROM shop_products t GROUP BY product_id
    UNION ALL SELECT 'shop_categories', count(*), count(DISTINCT t)
    FROM shop_categories t GROUP BY product_category_name
    UNION ALL SELECT 'shop_geolocation', count(*), count(DISTINCT t)
    FROM ${geolocation_without_nan} t GROUP BY geolocation_zip_code_prefix
    UNION ALL SELECT 'shop_' || unnest(['orders', 'order_items', 'payments', 'reviews', 'customers',
                                        'sellers', 'products', 'categories', 'geolocation']), 0, 0
)
SELECT table_name, sum(copies)::BIGINT AS row_count, sum(copies - versions)::BIGINT AS repeated_rows,
       sum(greatest(copies - 1, 0))::BIGINT AS repeated_keys,
       count(*) FILTER (versions > 1) AS conflicting_keys
FROM keyed
GROUP BY table_name
