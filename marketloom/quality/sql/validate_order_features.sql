SELECT * FROM ${late_implies_delivered}
UNION ALL
SELECT 'orders_transformed', 'required_column', column_name, 1, 'info' FROM ${required_columns}
UNION ALL
SELECT 'orders_transformed', 'flag_distribution', flag || '=' || value, count, 'info'
FROM ${flag_distributions}
UNION ALL
SELECT 'orders_transformed', 'summary',
       unnest(['avg_days', 'median_days', 'late_pct', 'delivered_pct', 'approved_pct']),
       unnest([avg_days, median_days, late_pct, delivered_pct, approved_pct]), 'info'
FROM ${order_summary}
