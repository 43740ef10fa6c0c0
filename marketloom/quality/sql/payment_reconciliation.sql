WITH owed AS (
    SELECT order_id, sum(price + freight_value) AS amount
    FROM shop_order_items
    WHERE order_id IS NOT NULL
    GROUP BY order_id
), compared AS (
    SELECT coalesce(o.order_id, p.order_id) AS order_id,
           coalesce(amount, 0)::DECIMAL(28, 2) AS item_total,
           coalesce(payment_value, 0)::DECIMAL(28, 2) AS paid_total,
           (paid_total - item_total)::DECIMAL(28, 2) AS difference,
           CASE WHEN o.order_id IS NULL THEN 'no_items'
                WHEN p.order_id IS NULL THEN 'no_payment'
                WHEN difference < 0 THEN 'underpaid'
                ELSE 'overpaid' END AS reason
    FROM owed o FULL JOIN ${payment_totals} p ON o.order_id = p.order_id
)
SELECT *, EXISTS (SELECT 1 FROM shop_orders s WHERE s.order_id = c.order_id) AS known_order
FROM compared c
WHERE difference <> 0
