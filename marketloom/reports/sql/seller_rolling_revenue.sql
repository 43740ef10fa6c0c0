SELECT seller_id, purchase_date, earned::DECIMAL(28, 2) AS revenue,
       (sum(earned) OVER (w RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW))
           ::DECIMAL(28, 2) AS revenue_28d,
       coalesce(sum(earned) OVER (
           w RANGE BETWEEN INTERVAL 55 DAY PRECEDING AND INTERVAL 28 DAY PRECEDING
       ), 0)::DECIMAL(28, 2) AS previous_28d
FROM (
    SELECT seller_id, purchased::DATE AS purchase_date, sum(price + freight_value) AS earned
    FROM shop_order_items JOIN ${single_orders} o USING (order_id)
    WHERE seller_id IS NOT NULL AND purchased IS NOT NULL AND price + freight_value IS NOT NULL
    GROUP BY 1, 2
)
WINDOW w AS (PARTITION BY seller_id ORDER BY purchase_date)
