SELECT round(10000 * count(*) FILTER (order_count > 1) / nullif(count(*), 0)) / 100
           AS repeat_purchase_rate
FROM ${orders_per_customer}
WHERE customer_id IS NOT NULL
