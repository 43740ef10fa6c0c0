SELECT order_id,
       floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date)
             / 86400e6)::BIGINT AS days
FROM shop_orders
