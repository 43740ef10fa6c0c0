WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM shop_customers a JOIN shop_customers b USING (customer_unique_id)
    WHERE a.customer_id <> b.customer_id
), reachable AS (
    SELECT customer_id, customer_id AS reached FROM shop_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON reached = one
), grouped AS (
    SELECT customer_id, min(reached) AS group_id, count(DISTINCT reached) AS accounts
    FROM reachable
    GROUP BY customer_id
), ordered AS (
    SELECT group_id, count(DISTINCT order_id) AS group_orders
    FROM grouped LEFT JOIN shop_orders USING (customer_id)
    GROUP BY group_id
)
SELECT customer_id, group_id, accounts, group_orders FROM grouped JOIN ordered USING (group_id)
