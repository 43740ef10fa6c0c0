WITH daily AS (
    SELECT purchased::DATE AS purchase_date, count(DISTINCT order_id) AS placed,
           sum(price + freight_value) AS earned
    FROM ${single_orders} o LEFT JOIN shop_order_items USING (order_id)
    WHERE purchased IS NOT NULL
    GROUP BY 1
), calendar AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE
               AS purchase_date
    FROM daily
)
SELECT purchase_date, coalesce(placed, 0) AS orders, coalesce(earned, 0)::DOUBLE AS revenue,
       avg(coalesce(earned, 0)) OVER (ORDER BY purchase_date ROWS 6 PRECEDING) AS avg_revenue_7d,
       (sum(coalesce(earned, 0)) OVER (ORDER BY purchase_date))::DOUBLE AS running_revenue
FROM calendar LEFT JOIN daily USING (purchase_date)
