WITH positions AS ${zip_prefix_locations},
shipped AS (
    SELECT o.*, 2 * 6371 * asin(sqrt(
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)
           )) AS km
    FROM (SELECT DISTINCT order_id, seller_id FROM shop_order_items WHERE seller_id IS NOT NULL) i
    JOIN ${single_orders} o USING (order_id)
    LEFT JOIN ${single_sellers} s USING (seller_id)
    LEFT JOIN ${single_customers} c USING (customer_id)
    LEFT JOIN positions a ON a.zip_prefix = lpad(s.prefix, greatest(length(s.prefix), 5)::INT, '0')
    LEFT JOIN positions b ON b.zip_prefix = lpad(c.prefix, greatest(length(c.prefix), 5)::INT, '0')
    WHERE purchased IS NOT NULL AND delivered IS NOT NULL
)
SELECT (floor(km / 100) * 100)::INT AS band_km, count(*) AS shipments,
       avg(floor(date_diff('microsecond', purchased, delivered) / 86400e6)) AS avg_delivery_days,
       avg(if(delivered > promised, 100, 0)) AS late_pct
FROM shipped
GROUP BY 1
