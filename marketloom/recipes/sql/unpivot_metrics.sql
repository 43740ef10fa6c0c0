SELECT 1 AS position, 'Price' AS label, avg(price) AS value FROM shop_order_items
UNION ALL SELECT 2, 'Freight', avg(freight_value) FROM shop_order_items
