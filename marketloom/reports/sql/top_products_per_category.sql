SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INT AS rank,
       product_id, revenue::DOUBLE AS total_revenue,
       100 * revenue / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS share_pct
FROM ${product_revenue} r JOIN ${product_categories} c USING (product_id)
QUALIFY rank <= 3
