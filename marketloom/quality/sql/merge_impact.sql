WITH winners AS ${winning_updates},
old_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (* EXCLUDE (order_id)))
), new_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM winners WHERE action = 'upsert')
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (* EXCLUDE (order_id)))
), effects AS (
    SELECT column_name,
           CASE WHEN old_value IS NULL THEN 'filled'
                WHEN new_value IS NULL THEN 'cleared' ELSE 'changed' END AS effect
    FROM old_cells JOIN new_cells USING (order_id, column_name)
    WHERE old_value IS DISTINCT FROM new_value
    UNION ALL
    SELECT '*', CASE WHEN action = 'delete' THEN 'deleted'
                     WHEN o.order_id IS NULL THEN 'inserted' ELSE 'replaced' END
    FROM winners w LEFT JOIN shop_orders o ON w.order_id = o.order_id
    WHERE action = 'upsert' OR o.order_id IS NOT NULL
)
SELECT column_name, effect, count(*) AS row_count FROM effects GROUP BY ALL
