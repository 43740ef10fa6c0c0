WITH steps AS (
    SELECT order_status AS from_status,
           lead(valid_from) OVER later IS DISTINCT FROM valid_to AS deleted,
           if(deleted, NULL, lead(order_status) OVER later) AS to_status,
           date_diff('microsecond', valid_from, valid_to) / 3600e6 AS hours
    FROM ${order_status_history}
    WINDOW later AS (PARTITION BY order_id ORDER BY version)
)
SELECT from_status, to_status, deleted, count(*) AS transitions, avg(hours) AS avg_hours,
       max(hours) AS max_hours
FROM steps
WHERE hours IS NOT NULL
GROUP BY ALL
