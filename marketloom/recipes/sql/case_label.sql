SELECT order_id, [NULL, 'On Time', 'Late'][1 + delivered_flag + late_delivery_flag] AS punctuality
FROM ${order_features}
