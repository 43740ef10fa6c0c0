SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
       coalesce(sum(payment_value), 0)::DOUBLE AS payment_value
FROM ${orders_transformed}
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1
ORDER BY 1
