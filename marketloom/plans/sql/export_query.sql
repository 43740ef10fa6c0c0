SELECT payment_type, payment_installments, count(*) AS payments,
       count(DISTINCT order_id) AS orders, sum(payment_value)::DOUBLE AS total_value
FROM shop_payments
WHERE payment_value >= 0.01
GROUP BY payment_type, payment_installments
