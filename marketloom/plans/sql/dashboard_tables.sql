SELECT 'revenue_by_category' AS panel, count(*) AS row_count, sum(total_revenue) AS total
FROM ${charted_categories}
UNION ALL SELECT 'funnel_stages', count(*), sum(count) FROM ${funnel_stages}
UNION ALL SELECT 'average_paid_order_value', count(*), sum(avg_order_value)
FROM ${average_paid_order_value}
UNION ALL SELECT 'repeat_customer_rate', count(*), sum(repeat_purchase_rate)
FROM ${repeat_customer_rate}
UNION ALL SELECT 'monthly_item_revenue_in_range', count(*), sum(total_revenue)
FROM ${monthly_item_revenue_in_range}
UNION ALL SELECT 'payment_methods', count(*), sum(total_value) FROM ${payment_methods}
UNION ALL SELECT 'top_states', count(*), sum(total_revenue) FROM ${top_states}
UNION ALL SELECT 'seller_performance', count(*), sum(total_revenue) FROM ${seller_performance}
UNION ALL SELECT 'top_products_labelled', count(*), sum(total_revenue)
FROM ${top_products_labelled}
