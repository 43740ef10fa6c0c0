SELECT 'orders_over_time' AS report, count(*) AS row_count, sum(total_orders)::DOUBLE AS total
FROM ${orders_over_time}
UNION ALL SELECT 'customer_retention', count(*), sum(num_customers) FROM ${customer_retention}
UNION ALL SELECT 'delivery_performance_by_state', count(*), sum(avg_delivery_days)
FROM ${delivery_performance_by_state}
UNION ALL SELECT 'revenue_by_category', count(*), sum(total_revenue) FROM ${revenue_by_category}
UNION ALL SELECT 'top_products', count(*), sum(total_revenue) FROM ${top_products}
UNION ALL SELECT 'conversion_funnel', count(*), sum(delivered_orders) FROM ${conversion_funnel}
UNION ALL SELECT 'average_order_value', count(*), sum(avg_order_value) FROM ${average_order_value}
UNION ALL SELECT 'repeat_purchase_rate', count(*), sum(repeat_purchase_rate_pct)
FROM ${repeat_purchase_rate}
