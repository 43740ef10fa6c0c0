WITH chosen AS (
    SELECT * FROM shop_orders
    WHERE order_purchase_timestamp::DATE BETWEEN DATE '2023-03-15' AND DATE '2024-02-29'
)
SELECT * FROM (WITH shop_orders AS (SELECT * FROM chosen) SELECT * FROM ${monthly_item_revenue})
ORDER BY month
