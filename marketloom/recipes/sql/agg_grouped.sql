SELECT payment_type, payment_installments, count(*) AS count FROM shop_payments GROUP BY 1, 2
