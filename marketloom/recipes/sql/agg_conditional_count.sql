SELECT payment_type, count(*) FILTER (payment_installments > 1) AS in_instalments
FROM shop_payments
GROUP BY 1
