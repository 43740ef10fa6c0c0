SELECT order_id, order_item_id, 100 * price / nullif(freight_value, 0) AS price_pct_of_freight
FROM shop_order_items
