SELECT avg(delivery_time_days) AS avg_days, median(delivery_time_days) AS median_days,
       avg(100 * late_delivery_flag) AS late_pct, avg(100 * delivered_flag) AS delivered_pct,
       avg(100 * approved_flag) AS approved_pct
FROM ${order_features}
