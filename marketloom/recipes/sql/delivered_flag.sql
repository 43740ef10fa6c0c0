SELECT order_id, delivered_flag FROM ${order_features}
