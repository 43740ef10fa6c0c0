WITH cancelled AS (
    SELECT order_id FROM shop_orders
    WHERE lower(trim(order_status, ' ')) = 'cancelled' AND order_id IS NOT NULL
), waits AS (
    SELECT upper(trim(c.customer_state, ' ')) AS customer_state, delivered IS NOT NULL AS arrived,
           floor(date_diff('microsecond', purchased, coalesce(
               delivered, (SELECT max(order_purchase_timestamp) FROM shop_orders)
           )) / 86400e6)::BIGINT AS days
    FROM ${single_orders} o
    LEFT JOIN ${single_customers} c USING (customer_id)
    WHERE delivered IS NOT NULL OR order_id NOT IN (FROM cancelled)
), steps AS (
    SELECT DISTINCT customer_state, days,
           count(*) OVER (PARTITION BY customer_state ORDER BY days DESC) AS waiting_orders,
           count(*) FILTER (arrived) OVER (PARTITION BY customer_state, days) AS delivered_orders
    FROM waits
    WHERE days >= 0
)
SELECT *, 100 * (1 - product(1 - delivered_orders / waiting_orders)
                     OVER (PARTITION BY customer_state ORDER BY days)) AS delivered_pct
FROM steps
WHERE delivered_orders > 0
