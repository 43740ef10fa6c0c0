SELECT '***' || right(product_id, 4) || ' - ' || coalesce(category, 'None') AS product,
       num_orders AS order_count, total_revenue
FROM ${top_products}
ORDER BY total_revenue DESC NULLS LAST, product_id, category NULLS FIRST
