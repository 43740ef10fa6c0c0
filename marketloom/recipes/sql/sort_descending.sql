SELECT order_id, payment_value FROM shop_payments
ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
