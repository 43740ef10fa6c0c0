SELECT 'delivery_time_stats' AS report, count(*) AS row_count, sum(mean) AS total
FROM ${delivery_time_stats}
UNION ALL SELECT 'delivery_time_histogram', count(*), sum(count) FROM ${delivery_time_histogram}
UNION ALL SELECT 'delivery_time_density', count(*), sum(scaled_count) FROM ${delivery_time_density}
UNION ALL SELECT 'late_delivery_distribution', count(*), sum(count)
FROM ${late_delivery_distribution}
UNION ALL SELECT 'monthly_payment_revenue', count(*), sum(payment_value)
FROM ${monthly_payment_revenue}
UNION ALL SELECT 'revenue_by_category', count(*), sum(total_revenue) FROM ${charted_categories}
UNION ALL SELECT 'top_products', count(*), sum(total_revenue) FROM ${top_products}
UNION ALL SELECT 'funnel_stages', count(*), sum(count) FROM ${funnel_stages}
UNION ALL SELECT 'average_order_value', count(*), sum(avg_order_value) FROM ${average_order_value}
UNION ALL SELECT 'repeat_purchase_rate', count(*), sum(repeat_purchase_rate_pct)
FROM ${repeat_purchase_rate}
