WITH cells AS (
    SELECT 'price' AS column_name, price::DOUBLE AS x FROM shop_order_items
    UNION ALL SELECT 'freight_value', freight_value FROM shop_order_items
    UNION ALL SELECT 'payment_value', payment_value FROM shop_payments
    UNION ALL SELECT 'geolocation_lat', geolocation_lat FROM shop_geolocation
    UNION ALL SELECT 'geolocation_lng', geolocation_lng FROM shop_geolocation
    UNION ALL SELECT unnest(['price', 'freight_value', 'payment_value', 'geolocation_lat',
                             'geolocation_lng']), NULL
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean, median(x) AS median,
       stddev_samp(x) AS std, min(x) AS min, max(x) AS max
FROM (SELECT column_name, if(isfinite(x), x, NULL) AS x FROM cells)
GROUP BY column_name
