SELECT avg(delivery_time_days) FILTER (delivered_flag = 1) AS avg_delivery_time,
       median(delivery_time_days) FILTER (delivered_flag = 1) AS median_delivery_time,
       avg(100 * late_delivery_flag) FILTER (delivered_flag = 1) AS late_percentage,
       avg(100 * delivered_flag) AS delivered_percentage,
       avg(100 * approved_flag) AS approved_percentage
FROM ${order_features}
