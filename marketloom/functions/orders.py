"""Business rules for order approval, delivery, late delivery and revenue."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.functions.columns import flag
from marketloom.functions.times import floor_days_between

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

DELIVERED = "delivered"
CANCELLED = "cancelled"

FLAG_COLUMNS = ("approved_flag", "delivered_flag", "late_delivery_flag")
FEATURE_COLUMNS = ("delivery_time_days", *FLAG_COLUMNS)


def delivery_days() -> Column:
    """Return whole days from purchase to delivery, or null if either timestamp is null."""
    return floor_days_between(PURCHASED_AT, DELIVERED_AT)


def is_approved() -> Column:
    """Check whether the order has an approval timestamp, regardless of its status."""
    return F.isnotnull(APPROVED_AT)


def is_delivered() -> Column:
    """Check whether the order has a delivery timestamp, regardless of its status."""
    return F.isnotnull(DELIVERED_AT)


def is_late() -> Column:
    """Check whether delivery was strictly after the estimate; null if either timestamp is null."""
    return F.col(DELIVERED_AT) > F.col(ESTIMATED_DELIVERY_AT)


def has_status(status: str) -> Column:
    """Check whether the order has this status, ignoring ASCII case and surrounding spaces."""
    return F.coalesce(
        F.col("order_status").rlike(rf"(?i)\A *{status} *\z"), F.lit(False)
    )


def delivery_features() -> dict[str, Column]:
    """Return the four derived order columns, all non-null. Undelivered orders get 0 days."""
    return {
        "delivery_time_days": F.coalesce(delivery_days(), F.lit(0)),
        "approved_flag": flag(is_approved()),
        "delivered_flag": flag(is_delivered()),
        "late_delivery_flag": flag(is_late()),
    }


def price_with_freight() -> Column:
    """Return item revenue (price plus freight); null if either is null, so sums skip the item."""
    return F.col("price") + F.col("freight_value")
