SELECT upper(trim(s.seller_state, ' ')) AS seller_state,
       upper(trim(c.customer_state, ' ')) AS customer_state,
       count(*) AS shipments,
       avg(if(delivered <= promised, 100, 0)) AS on_time_pct,
       avg(ceil(date_diff('microsecond', purchased, promised) / 86400e6)) AS avg_promised_days,
       list_sort(list(ceil(date_diff('microsecond', purchased, delivered) / 86400e6)::BIGINT))
           [(count(*) * 95 + 99) // 100] AS needed_days
FROM (SELECT DISTINCT order_id, seller_id FROM shop_order_items WHERE seller_id IS NOT NULL) i
JOIN ${single_orders} o USING (order_id)
LEFT JOIN ${single_sellers} s USING (seller_id)
LEFT JOIN ${single_customers} c USING (customer_id)
WHERE delivered >= purchased AND promised IS NOT NULL
GROUP BY 1, 2
