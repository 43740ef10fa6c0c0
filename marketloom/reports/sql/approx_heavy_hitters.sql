SELECT column_name, value, count(*) AS items
FROM (
    SELECT unnest(['seller_id', 'product_id']) AS column_name, unnest([seller_id, product_id]) AS value
    FROM shop_order_items
)
WHERE value IS NOT NULL
GROUP BY column_name, value
QUALIFY 200 * count(*) >= sum(count(*)) OVER (PARTITION BY column_name)
