SELECT order_id, late_delivery_flag FROM ${order_features}
