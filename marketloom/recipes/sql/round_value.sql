SELECT order_id, payment_sequential,
       round(100 * payment_value / nullif(payment_installments, 0)) / 100 AS instalment
FROM shop_payments
