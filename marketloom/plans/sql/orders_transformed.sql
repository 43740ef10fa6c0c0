SELECT o.*, p.payment_value
FROM ${order_features} o
LEFT JOIN ${payment_totals} p ON o.order_id = p.order_id
