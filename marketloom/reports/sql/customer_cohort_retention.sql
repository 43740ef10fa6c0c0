WITH purchases AS (
    SELECT customer_id, date_trunc('month', order_purchase_timestamp) AS bought_in,
           min(bought_in) OVER (PARTITION BY customer_id) AS cohort
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, bought_in)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       100 * active_customers / cohort_size AS retention_pct
FROM purchases JOIN sizes USING (cohort)
GROUP BY cohort, bought_in, cohort_size
