SELECT order_count, count(*) AS customers FROM ${orders_per_customer} GROUP BY 1
