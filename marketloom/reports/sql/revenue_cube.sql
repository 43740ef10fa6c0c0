SELECT grouping(purchase_month, customer_state, category)::INT AS level, purchase_month AS month,
       customer_state AS state, category, count(*) AS items, count(DISTINCT order_id) AS orders,
       sum(item_revenue)::DOUBLE AS total_revenue
FROM ${item_sales_mart}
GROUP BY CUBE (purchase_month, customer_state, category)
HAVING count(*) > 0
