SELECT date_trunc('hour', received_at) AS window_start, count(DISTINCT update_id) AS updates,
       count(*) - updates AS redelivered,
       count(DISTINCT update_id) FILTER (update_id NOT IN (SELECT update_id FROM ${valid_updates}))
           AS invalid,
       count(DISTINCT update_id) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS delayed,
       max(floor(date_diff('microsecond', changed_at, received_at) / 1e6))::BIGINT
           AS max_delay_seconds
FROM shop_order_updates
GROUP BY 1
