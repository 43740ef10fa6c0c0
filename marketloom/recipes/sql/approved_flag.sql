SELECT order_id, approved_flag FROM ${order_features}
