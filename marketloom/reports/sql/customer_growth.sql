WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_purchase_timestamp) AS start
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND start IS NOT NULL
), this_month AS (
    SELECT *, start = min(start) OVER (PARTITION BY customer_id) AS is_first FROM active
), last_month AS (
    SELECT customer_id, start + INTERVAL 1 MONTH AS start, true AS was_active FROM active
)
SELECT strftime(start, '%Y-%m') AS month,
       count(*) FILTER (is_first) AS new_customers,
       count(*) FILTER (NOT is_first AND was_active) AS retained_customers,
       count(*) FILTER (NOT is_first AND was_active IS NULL) AS returning_customers,
       count(*) FILTER (is_first IS NULL) AS lapsed_customers,
       max(start) < (SELECT max(start) FROM active) AS complete
FROM this_month FULL JOIN last_month USING (customer_id, start)
WHERE start <= (SELECT max(start) FROM active)
GROUP BY month
ORDER BY month
