SELECT order_id, sum(payment_value)::DECIMAL(28, 2) AS payment_value
FROM shop_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
