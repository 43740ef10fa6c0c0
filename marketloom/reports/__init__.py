"""Business reports over the star schema, read from a warehouse or directly from an extract."""

from marketloom.reports.cross_selling import (
    frequent_category_sets,
    product_copurchase_rank,
    products_bought_together,
)
from marketloom.reports.customers import (
    customer_identity_groups,
    customer_rfm_scores,
    repurchase_intervals,
)
from marketloom.reports.delivery import (
    delivery_metrics,
    delivery_performance_by_state,
    delivery_time_density,
    delivery_time_histogram,
    delivery_time_stats,
    fulfilment_stage_durations,
    late_delivery_distribution,
    order_summary,
    review_score_by_lateness,
)
from marketloom.reports.estimates import (
    approx_customer_reach,
    approx_heavy_hitters,
    approx_order_value_quantiles,
)
from marketloom.reports.finance import instalment_cash_flow, seller_payouts
from marketloom.reports.geography import delivery_by_distance, zip_prefix_locations
from marketloom.reports.growth import customer_growth, revenue_bridge
from marketloom.reports.late_causes import late_delivery_drivers
from marketloom.reports.orders import (
    conversion_funnel,
    funnel_stages,
    open_order_backlog,
    orders_over_time,
)
from marketloom.reports.payments import (
    average_order_value,
    average_paid_order_value,
    monthly_payment_revenue,
    payment_method_share,
    payment_methods,
)
from marketloom.reports.products import (
    product_revenue_concentration,
    revenue_by_category,
    top_products,
    top_products_labelled,
    top_products_per_category,
)
from marketloom.reports.promises import delivery_survival, promise_review
from marketloom.reports.retention import (
    customer_cohort_retention,
    customer_retention,
    repeat_customer_rate,
    repeat_purchase_rate,
    repeat_rate_by_person,
    retention_by_lateness,
)
from marketloom.reports.revenue import (
    daily_revenue_trend,
    monthly_item_revenue,
    monthly_item_revenue_in_range,
    revenue_cube,
    top_states,
)
from marketloom.reports.sellers import (
    seller_concentration,
    seller_performance,
    seller_rolling_revenue,
    seller_scorecard,
)

__all__ = [
    "approx_customer_reach",
    "approx_heavy_hitters",
    "approx_order_value_quantiles",
    "average_order_value",
    "average_paid_order_value",
    "conversion_funnel",
    "customer_cohort_retention",
    "customer_growth",
    "customer_identity_groups",
    "customer_retention",
    "customer_rfm_scores",
    "daily_revenue_trend",
    "delivery_by_distance",
    "delivery_metrics",
    "delivery_performance_by_state",
    "delivery_survival",
    "delivery_time_density",
    "delivery_time_histogram",
    "delivery_time_stats",
    "frequent_category_sets",
    "fulfilment_stage_durations",
    "funnel_stages",
    "instalment_cash_flow",
    "late_delivery_distribution",
    "late_delivery_drivers",
    "monthly_item_revenue",
    "monthly_item_revenue_in_range",
    "monthly_payment_revenue",
    "open_order_backlog",
    "order_summary",
    "orders_over_time",
    "payment_method_share",
    "payment_methods",
    "product_copurchase_rank",
    "product_revenue_concentration",
    "products_bought_together",
    "promise_review",
    "repeat_customer_rate",
    "repeat_purchase_rate",
    "repeat_rate_by_person",
    "repurchase_intervals",
    "retention_by_lateness",
    "revenue_bridge",
    "revenue_by_category",
    "revenue_cube",
    "review_score_by_lateness",
    "seller_concentration",
    "seller_payouts",
    "seller_performance",
    "seller_rolling_revenue",
    "seller_scorecard",
    "top_products",
    "top_products_labelled",
    "top_products_per_category",
    "top_states",
    "zip_prefix_locations",
]
