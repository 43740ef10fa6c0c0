SELECT order_id, customer_id, customer_state, count(*) AS matches
FROM (SELECT row_number() OVER () AS entry, * FROM shop_orders) o
JOIN shop_customers USING (customer_id)
GROUP BY entry, 1, 2, 3
