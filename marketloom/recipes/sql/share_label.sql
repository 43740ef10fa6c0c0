SELECT customer_state, if(tenths > 30, format('{:.1f}%', round_even(tenths, 0) / 10), '') AS label
FROM (
    SELECT customer_state, 1000 * count(*) / sum(count(*)) OVER () AS tenths
    FROM shop_customers
    GROUP BY 1
)
