SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, format('{:,}', count(*)) AS orders,
       format('{:.2f}%', round(10000 * sum(late_delivery_flag) / count(*)) / 100) AS late
FROM ${order_features}
GROUP BY 1
