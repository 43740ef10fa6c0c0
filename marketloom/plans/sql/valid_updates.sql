SELECT * FROM shop_order_updates
WHERE order_id IS NOT NULL AND changed_at IS NOT NULL AND action IN ('upsert', 'delete')
