WITH shop_orders AS (
    SELECT * EXCLUDE (update_id, received_at, changed_at, action), update_id, changed_at
    FROM ${winning_updates}
    WHERE action = 'upsert'
)
SELECT * FROM ${order_features}
