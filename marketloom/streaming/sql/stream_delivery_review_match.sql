SELECT d.order_id, delivered_at, review_id, review_score, answered_at
FROM (
    SELECT DISTINCT order_id, order_delivered_customer_date AS delivered_at
    FROM shop_orders
    WHERE order_id IS NOT NULL AND order_delivered_customer_date IS NOT NULL
) d
LEFT JOIN (
    SELECT DISTINCT order_id, review_id, review_score, review_answer_timestamp AS answered_at
    FROM shop_reviews
) r ON d.order_id = r.order_id
   AND answered_at BETWEEN delivered_at AND delivered_at + INTERVAL 168 HOUR
