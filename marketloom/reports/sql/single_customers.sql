SELECT customer_id, max(customer_unique_id) AS person, max(customer_state) AS customer_state,
       max(customer_zip_code_prefix) AS prefix
FROM shop_customers
WHERE customer_id IS NOT NULL
GROUP BY customer_id
