SELECT payment_type, median(payment_value::DOUBLE) AS median_value
FROM shop_payments
GROUP BY 1
