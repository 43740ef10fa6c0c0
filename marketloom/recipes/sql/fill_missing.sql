SELECT order_id, coalesce(days, 0) AS delivery_time_days FROM ${delivery_time_days}
