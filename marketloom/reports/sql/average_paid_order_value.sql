SELECT round(100 * sum(payment_value) / nullif(count(DISTINCT order_id), 0)) / 100 AS avg_order_value,
       format('R$$ {:,.2f}', avg_order_value) AS display
FROM shop_payments
