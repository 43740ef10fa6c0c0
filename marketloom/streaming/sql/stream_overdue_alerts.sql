SELECT order_id, customer_id, order_estimated_delivery_date,
       date_diff('microsecond', order_estimated_delivery_date, clock) // 86400000000 AS overdue_days
FROM (SELECT *, max(changed_at) OVER () AS clock FROM ${winning_updates})
WHERE action = 'upsert' AND order_delivered_customer_date IS NULL
  AND order_estimated_delivery_date < clock AND order_status IS DISTINCT FROM 'cancelled'
