WITH earned AS (
    SELECT category, sum(price + freight_value) AS revenue,
           100 * revenue::DOUBLE / sum(revenue) OVER (PARTITION BY category) AS share
    FROM shop_order_items LEFT JOIN ${product_categories} p USING (product_id)
    WHERE seller_id IS NOT NULL
    GROUP BY category, seller_id
    HAVING revenue > 0
)
SELECT category, count(*) AS sellers, sum(revenue)::DOUBLE AS total_revenue,
       max(share) AS top_seller_pct, sum(share * share) AS herfindahl_index
FROM earned
GROUP BY category
