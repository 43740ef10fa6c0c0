WITH shop_order_updates AS (SELECT * FROM main.shop_order_updates WHERE changed_at <= '2024-08-01')
SELECT * FROM ${merge_order_updates}
