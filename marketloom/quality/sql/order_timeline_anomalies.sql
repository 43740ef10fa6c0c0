WITH verdicts AS (
    SELECT order_id,
           order_approved_at < order_purchase_timestamp AS approval_before_purchase,
           order_delivered_carrier_date < order_approved_at AS handover_before_approval,
           delivered < order_delivered_carrier_date AS delivery_before_handover,
           delivered < order_purchase_timestamp AS delivery_before_purchase,
           delivered IS NOT NULL AND order_approved_at IS NULL AS delivery_without_approval,
           delivered IS NOT NULL AND order_purchase_timestamp IS NULL AS delivery_without_purchase,
           delivered IS NULL AND lower(trim(order_status, ' ')) = 'delivered'
               AS status_without_delivery
    FROM (SELECT *, order_delivered_customer_date AS delivered FROM shop_orders)
)
SELECT order_id, anomaly, count(*) AS row_count
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (order_id)) INTO NAME anomaly VALUE holds)
WHERE holds
GROUP BY order_id, anomaly
