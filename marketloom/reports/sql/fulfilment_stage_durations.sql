SELECT month, stage, count(*) AS orders, avg(taken) AS mean_hours, median(taken) AS median_hours,
       quantile_cont(taken, 0.9) AS p90_hours
FROM (
    SELECT strftime(purchased, '%Y-%m') AS month,
           unnest(['approval', 'handover', 'transit']) AS stage,
           date_diff('microsecond', unnest([purchased, approved, handed_over]),
                     unnest([approved, handed_over, delivered])) / 3600e6 AS taken
    FROM ${single_orders}
    WHERE purchased IS NOT NULL
)
WHERE taken >= 0
GROUP BY month, stage
