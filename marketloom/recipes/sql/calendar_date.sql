SELECT order_id, order_purchase_timestamp::DATE AS purchase_date FROM shop_orders
