SELECT if(order_count = 1, 'First-time', 'Repeat') AS customer_type, count(*) AS num_customers
FROM ${orders_per_customer}
GROUP BY 1
ORDER BY 1
