SELECT late_delivery_flag, if(late_delivery_flag = 1, 'Late', 'On Time') AS label,
       count(*) AS count, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM ${order_features}
GROUP BY 1
ORDER BY 1
