WITH sides AS (
    SELECT *, false AS merged FROM shop_orders
    UNION ALL SELECT *, true FROM ${merged_orders}
)
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
       count(DISTINCT order_id) FILTER (NOT merged) AS orders_before,
       count(DISTINCT order_id) FILTER (merged) AS orders_after,
       count(order_delivered_customer_date) FILTER (NOT merged) AS delivered_before,
       count(order_delivered_customer_date) FILTER (merged) AS delivered_after,
       orders_before <> orders_after OR delivered_before <> delivered_after AS changed
FROM sides
GROUP BY 1
