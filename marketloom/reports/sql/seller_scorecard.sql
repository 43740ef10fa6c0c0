WITH shipments AS (
    SELECT seller_id, order_id, sum(price + freight_value) AS revenue,
           min(shipping_limit_date) AS deadline
    FROM shop_order_items
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id, order_id
), scores AS (
    SELECT order_id, avg(review_score) AS score
    FROM shop_reviews
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY order_id
)
SELECT seller_id, sum(revenue)::DOUBLE AS total_revenue, count(order_id) AS orders,
       count(delivered) AS delivered_orders, count(*) FILTER (delivered > promised) AS late_orders,
       count(*) FILTER (handed_over > deadline) AS late_handovers, avg(score) AS avg_review_score
FROM shipments LEFT JOIN ${single_orders} o USING (order_id) LEFT JOIN scores USING (order_id)
GROUP BY seller_id
