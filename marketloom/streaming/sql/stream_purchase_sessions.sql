WITH paused AS (
    SELECT customer_id, order_id, order_purchase_timestamp AS moment,
           lag(moment) OVER (PARTITION BY customer_id ORDER BY moment) AS previous
    FROM shop_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (moment > previous + INTERVAL 30 MINUTE)
               OVER (PARTITION BY customer_id ORDER BY moment) AS visit
    FROM paused
)
SELECT customer_id, min(moment) AS session_start, max(moment) AS session_end,
       count(DISTINCT order_id) AS orders
FROM numbered
GROUP BY customer_id, visit
