SELECT o.* FROM shop_orders o ANTI JOIN ${winning_updates} w ON o.order_id = w.order_id
UNION ALL
SELECT * EXCLUDE (update_id, received_at, changed_at, action)
FROM ${winning_updates}
WHERE action = 'upsert'
