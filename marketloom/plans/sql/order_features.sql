SELECT *,
       coalesce(floor(date_diff('microsecond', order_purchase_timestamp,
                                order_delivered_customer_date) / 86400e6), 0)::BIGINT
           AS delivery_time_days,
       (order_approved_at IS NOT NULL)::INT AS approved_flag,
       (order_delivered_customer_date IS NOT NULL)::INT AS delivered_flag,
       coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)::INT
           AS late_delivery_flag
FROM shop_orders
