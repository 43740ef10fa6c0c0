WITH dated AS (
    SELECT customer_state AS state, delivered::DATE AS closed, promised::DATE AS due,
           purchased::DATE AS opened, max(purchased::DATE) OVER () AS last_day
    FROM ${single_orders} o LEFT JOIN ${single_customers} c USING (customer_id)
    WHERE purchased IS NOT NULL
), open_days AS (
    SELECT *, unnest(generate_series(opened, least(last_day, closed - 1), INTERVAL 1 DAY))::DATE
               AS backlog_date
    FROM dated
)
SELECT backlog_date, state, count(*) AS open_orders,
       count(*) FILTER (due < backlog_date) AS overdue_orders
FROM open_days
GROUP BY backlog_date, state
