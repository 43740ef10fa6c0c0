WITH earned AS (
    SELECT order_id, seller_id, coalesce(sum(price + freight_value) * 100, 0)::HUGEINT AS cents
    FROM shop_order_items
    WHERE order_id IS NOT NULL AND seller_id IS NOT NULL
    GROUP BY ALL
), weighed AS (
    SELECT *, if(max(cents) OVER (PARTITION BY order_id) > 0, cents, 1) AS weight FROM earned
), lined_up AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id ORDER BY seller_id) AS so_far,
           sum(weight) OVER (PARTITION BY order_id) AS whole
    FROM weighed
    WHERE weight > 0
), paid_orders AS (
    SELECT order_id, (sum(payment_value) * 100)::HUGEINT AS paid
    FROM shop_payments
    WHERE payment_value IS NOT NULL
    GROUP BY order_id
)
SELECT seller_id, strftime(purchased, '%Y-%m') AS month, count(order_id) AS orders,
       (coalesce(sum(cents), 0) * 0.01)::DECIMAL(28, 2) AS item_revenue,
       (sum(coalesce(paid * so_far // whole - paid * (so_far - weight) // whole, paid, 0))
            * 0.01)::DECIMAL(28, 2) AS payout
FROM (SELECT * FROM lined_up FULL JOIN paid_orders USING (order_id))
LEFT JOIN ${single_orders} o USING (order_id)
GROUP BY seller_id, month
