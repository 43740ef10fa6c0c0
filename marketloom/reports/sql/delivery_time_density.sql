WITH observations AS (SELECT delivery_time_days AS x FROM ${order_features})
SELECT * FROM ${gaussian_density}
ORDER BY point
