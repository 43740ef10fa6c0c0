SELECT order_status, count(*) AS orders, sum(payment_value)::DOUBLE AS paid
FROM ${orders_transformed}
GROUP BY order_status
