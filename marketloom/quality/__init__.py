"""Data quality: validation of stored tables, integrity checks on raw data, and profiling of both."""

from marketloom.quality.feed_impact import merge_impact
from marketloom.quality.inspection import (
    infer_raw_schema,
    numeric_summary_stats,
    preview_rows,
    table_columns,
    table_profile,
    value_counts,
)
from marketloom.quality.integrity import (
    duplicate_rows,
    order_timeline_anomalies,
    orphan_references,
    payment_reconciliation,
)
from marketloom.quality.plausibility import (
    label_drift,
    price_outliers,
    volume_anomalies,
)
from marketloom.quality.validation import (
    flag_distributions,
    late_implies_delivered,
    missing_values,
    required_columns,
    undelivered_count,
    validate_order_features,
    validate_tables,
)

__all__ = [
    "duplicate_rows",
    "flag_distributions",
    "infer_raw_schema",
    "label_drift",
    "late_implies_delivered",
    "merge_impact",
    "missing_values",
    "numeric_summary_stats",
    "order_timeline_anomalies",
    "orphan_references",
    "payment_reconciliation",
    "preview_rows",
    "price_outliers",
    "required_columns",
    "table_columns",
    "table_profile",
    "undelivered_count",
    "validate_order_features",
    "validate_tables",
    "value_counts",
    "volume_anomalies",
]
