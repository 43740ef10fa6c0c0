SELECT order_id, sum(payment_value)::DECIMAL(28, 2) AS paid,
       coalesce(sum(payment_value), 0)::DECIMAL(28, 2) AS paid_or_zero
FROM shop_payments
GROUP BY 1
