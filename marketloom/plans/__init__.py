"""Batch jobs that write data: loads, merges, exports and derived tables."""

from marketloom.plans.addresses import customer_addresses
from marketloom.plans.catch_up import catch_up_warehouse
from marketloom.plans.exports import (
    dashboard_tables,
    exploration_tables,
    export_query,
    export_reports,
    export_reviews_csv,
    sql_query,
)
from marketloom.plans.history import (
    order_status_history,
    orders_as_of,
    status_transitions,
)
from marketloom.plans.ingest import ingest_order_files, order_file_audit
from marketloom.plans.marts import item_sales_mart, sample_orders
from marketloom.plans.merge import incremental_orders_over_time, merge_order_updates
from marketloom.plans.refresh import (
    build_and_validate,
    build_product_dimension,
    build_warehouse,
    load_raw_bundle,
    order_features,
    orders_transformed,
    reload_cleaned_csv,
    translate_categories,
    write_csv_bundle,
    write_warehouse,
)
from marketloom.plans.repair import repair_warehouse

__all__ = [
    "build_and_validate",
    "build_product_dimension",
    "build_warehouse",
    "catch_up_warehouse",
    "customer_addresses",
    "dashboard_tables",
    "exploration_tables",
    "export_query",
    "export_reports",
    "export_reviews_csv",
    "incremental_orders_over_time",
    "ingest_order_files",
    "item_sales_mart",
    "load_raw_bundle",
    "merge_order_updates",
    "order_features",
    "order_file_audit",
    "order_status_history",
    "orders_as_of",
    "orders_transformed",
    "reload_cleaned_csv",
    "repair_warehouse",
    "sample_orders",
    "sql_query",
    "status_transitions",
    "translate_categories",
    "write_csv_bundle",
    "write_warehouse",
]
