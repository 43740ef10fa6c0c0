WITH counts AS (
    SELECT order_purchase_timestamp::DATE AS purchase_date, count(DISTINCT order_id) AS placed
    FROM shop_orders
    GROUP BY 1
), calendar AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE
               AS purchase_date
    FROM counts
), days AS (
    SELECT purchase_date, coalesce(placed, 0) AS orders
    FROM calendar LEFT JOIN counts USING (purchase_date)
)
SELECT d.purchase_date, d.orders,
       d.purchase_date < (SELECT max(purchase_date) FROM counts) AS complete,
       median(earlier.orders) AS expected_orders,
       (d.orders - expected_orders) / sqrt(expected_orders + 1) AS deviation
FROM (SELECT *, unnest(range(1, 9))::INT AS weeks FROM days) d
JOIN days earlier ON earlier.purchase_date = d.purchase_date - 7 * weeks
GROUP BY d.purchase_date, d.orders
HAVING count(*) = 8 AND abs(deviation) >= 4
