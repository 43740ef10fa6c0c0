WITH orders AS (
    SELECT *, strftime(purchased, '%Y-%m') AS month FROM ${single_orders} WHERE month IS NOT NULL
), labels AS (
    SELECT 'customer_state' AS column_name, customer_state AS value, month
    FROM orders LEFT JOIN ${single_customers} c USING (customer_id)
    UNION ALL
    SELECT 'payment_type', payment_type, month FROM shop_payments JOIN orders USING (order_id)
    UNION ALL
    SELECT 'category', category, month
    FROM shop_order_items
    JOIN orders USING (order_id)
    LEFT JOIN ${product_categories} p USING (product_id)
), counts AS (
    SELECT column_name, month, value, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY column_name, month) AS in_month,
           sum(count(*)) OVER (PARTITION BY column_name, value) AS of_label,
           sum(count(*)) OVER (PARTITION BY column_name) AS in_all
    FROM labels
    GROUP BY column_name, month, value
)
SELECT column_name, month, sum(n)::BIGINT AS row_count,
       100 * sum(greatest(n / in_month - of_label / in_all, 0)) AS drift_pct,
       first(value ORDER BY n * in_all - of_label * in_month DESC, value DESC) AS rising_value
FROM counts
GROUP BY column_name, month
