SELECT round(100 * sum(payment_value) / nullif(count(DISTINCT order_id), 0)) / 100 AS avg_order_value
FROM shop_orders LEFT JOIN ${payment_totals} p USING (order_id)
