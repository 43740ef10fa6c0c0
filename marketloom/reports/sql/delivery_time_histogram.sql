WITH observations AS (SELECT delivery_time_days AS x FROM ${order_features})
SELECT * FROM ${thirty_bins}
ORDER BY bin
