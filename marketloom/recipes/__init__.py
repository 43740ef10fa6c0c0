"""Short example queries, each demonstrating one library building block on full tables.

Analysts can use them as starting points for their own queries.
"""

from marketloom.recipes.aggregates import (
    agg_conditional_count,
    agg_conditional_distinct,
    agg_count,
    agg_count_distinct,
    agg_global,
    agg_grouped,
    agg_mean,
    agg_median,
    agg_min_max,
    agg_stddev,
    agg_sum,
    agg_two_level,
    density_curve,
    histogram,
    scalar_result,
    share_of_total,
    summary_stats,
    unpivot_metrics,
)
from marketloom.recipes.rows import (
    filter_by_value,
    filter_conjunction,
    filter_date_range,
    join_items_orders_customers,
    join_items_products,
    join_items_sellers,
    join_orders_customers,
    join_orders_items,
    project_columns,
    rename_columns,
    scan_table,
    sort_ascending,
    sort_descending,
    top_k,
    trim_trailing_period,
)
from marketloom.recipes.values import (
    approved_flag,
    calendar_date,
    case_label,
    cast_value,
    delivered_flag,
    delivery_time_days,
    fill_missing,
    format_currency,
    format_metric,
    item_revenue,
    late_delivery_flag,
    mask_identifier,
    month_label,
    month_period,
    null_test,
    parse_timestamp,
    product_label,
    round_value,
    safe_ratio,
    share_label,
)

__all__ = [
    "agg_conditional_count",
    "agg_conditional_distinct",
    "agg_count",
    "agg_count_distinct",
    "agg_global",
    "agg_grouped",
    "agg_mean",
    "agg_median",
    "agg_min_max",
    "agg_stddev",
    "agg_sum",
    "agg_two_level",
    "approved_flag",
    "calendar_date",
    "case_label",
    "cast_value",
    "delivered_flag",
    "delivery_time_days",
    "density_curve",
    "fill_missing",
    "filter_by_value",
    "filter_conjunction",
    "filter_date_range",
    "format_currency",
    "format_metric",
    "histogram",
    "item_revenue",
    "join_items_orders_customers",
    "join_items_products",
    "join_items_sellers",
    "join_orders_customers",
    "join_orders_items",
    "late_delivery_flag",
    "mask_identifier",
    "month_label",
    "month_period",
    "null_test",
    "parse_timestamp",
    "product_label",
    "project_columns",
    "rename_columns",
    "round_value",
    "safe_ratio",
    "scalar_result",
    "scan_table",
    "share_label",
    "share_of_total",
    "sort_ascending",
    "sort_descending",
    "summary_stats",
    "top_k",
    "trim_trailing_period",
    "unpivot_metrics",
]
