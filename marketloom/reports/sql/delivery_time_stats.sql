SELECT avg(d) AS mean, median(d) AS median, stddev_samp(d) AS std, min(d) AS min, max(d) AS max
FROM (SELECT delivery_time_days AS d FROM ${order_features})
