WITH purchases AS (
    SELECT *, row_number() OVER w AS order_number, lag(purchased) OVER w AS previous
    FROM ${single_orders}
    WHERE customer_id IS NOT NULL AND purchased IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY purchased, order_id)
), deliveries AS (
    SELECT DISTINCT customer_id, delivered FROM purchases WHERE delivered > purchased
)
SELECT p.order_id, p.customer_id, p.order_number,
       date_diff('microsecond', p.previous, p.purchased) // 86400000000 AS days_since_purchase,
       date_diff('microsecond', d.delivered, p.purchased) // 86400000000 AS days_since_delivery
FROM purchases p
ASOF LEFT JOIN deliveries d ON p.customer_id = d.customer_id AND p.purchased >= d.delivered
