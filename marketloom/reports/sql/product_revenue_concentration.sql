SELECT product_id, row_number() OVER w AS rank, revenue::DOUBLE AS total_revenue,
       100 * sum(revenue) OVER w / sum(revenue) OVER () AS cumulative_pct
FROM ${product_revenue}
WHERE revenue > 0
WINDOW w AS (ORDER BY revenue DESC, product_id)
