WITH nulls AS (
    SELECT 'customers_dim' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_customers) ON *)
    UNION ALL SELECT 'sellers_dim', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_sellers) ON *)
    UNION ALL SELECT 'products_dim', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ${translate_categories}) ON *)
    UNION ALL SELECT 'geolocation_dim', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ${geolocation_without_nan}) ON *)
    UNION ALL SELECT 'orders_fact', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_orders) ON *)
    UNION ALL SELECT 'order_items_fact', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_order_items) ON *)
    UNION ALL SELECT 'payments_fact', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_payments) ON *)
    UNION ALL SELECT 'reviews_fact', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_reviews) ON *)
)
SELECT table_name, 'missing_values' AS check_name, name AS subject, value::DOUBLE AS value,
       'warning' AS severity
FROM nulls
WHERE value > 0
UNION ALL
SELECT table_name, 'missing_values', '*', 0, 'info' FROM nulls GROUP BY 1 HAVING sum(value) = 0
