WITH purchases AS (
    SELECT * FROM ${single_orders} WHERE customer_id IS NOT NULL AND purchased IS NOT NULL
), firsts AS (
    SELECT *, delivered + INTERVAL 90 DAYS AS deadline FROM purchases
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY purchased, order_id) = 1
), judged AS (
    SELECT delivered > promised AS first_was_late,
           EXISTS (FROM purchases p
                   WHERE p.customer_id = f.customer_id
                     AND p.purchased > f.delivered AND p.purchased <= f.deadline) AS came_back
    FROM firsts f
    WHERE deadline <= (SELECT max(purchased) FROM purchases) AND promised IS NOT NULL
)
SELECT first_was_late, count(*) AS customers, count(*) FILTER (came_back) AS returned,
       100 * returned / customers AS returned_pct
FROM judged
GROUP BY first_was_late
