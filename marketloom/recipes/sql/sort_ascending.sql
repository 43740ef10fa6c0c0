SELECT order_id, order_purchase_timestamp FROM shop_orders
ORDER BY 2 NULLS FIRST, 1 NULLS FIRST
