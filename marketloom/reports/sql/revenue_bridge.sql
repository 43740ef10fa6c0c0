WITH sales AS (
    SELECT coalesce('id ' || product_id, 'unknown') AS product,
           date_trunc('month', purchased) AS start,
           count(*) AS units, sum(price + freight_value) AS earned
    FROM shop_order_items JOIN ${single_orders} o USING (order_id)
    WHERE purchased IS NOT NULL AND price + freight_value IS NOT NULL
    GROUP BY ALL
), previous AS (
    SELECT product, start + INTERVAL 1 MONTH AS start, units AS old_units, earned AS old_earned
    FROM sales
)
SELECT strftime(start, '%Y-%m') AS month,
       coalesce(sum(old_earned), 0)::DOUBLE AS previous_revenue,
       coalesce(sum(old_earned * (units / old_units) - old_earned), 0) AS volume_effect,
       coalesce(sum(earned - old_earned * (units / old_units)), 0) AS price_effect,
       coalesce(sum(earned) FILTER (old_units IS NULL), 0)::DOUBLE AS added_products,
       coalesce(-sum(old_earned) FILTER (units IS NULL), 0)::DOUBLE AS dropped_products,
       coalesce(sum(earned), 0)::DOUBLE AS revenue,
       max(start) < (SELECT max(start) FROM sales) AS complete
FROM sales FULL JOIN previous USING (product, start)
WHERE start <= (SELECT max(start) FROM sales)
GROUP BY month
ORDER BY month
