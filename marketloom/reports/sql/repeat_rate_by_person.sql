SELECT count(*) AS persons, count(*) FILTER (orders > 1) AS repeat_persons,
       count(*) FILTER (accounts > 1) AS multi_account_persons,
       round(10000 * repeat_persons / nullif(persons, 0)) / 100 AS repeat_rate_pct
FROM (
    SELECT count(*) AS orders, count(DISTINCT customer_id) AS accounts
    FROM ${single_orders} o JOIN ${single_customers} c USING (customer_id)
    WHERE person IS NOT NULL
    GROUP BY person
)
