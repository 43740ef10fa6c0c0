SELECT * FROM ${revenue_by_category}
ORDER BY total_revenue DESC NULLS LAST, category NULLS FIRST
LIMIT 15
