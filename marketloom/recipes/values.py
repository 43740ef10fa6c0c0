"""Recipes for deriving and formatting column values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import nan_to_null
from marketloom.functions.display import (
    currency_text,
    mask_id,
    format_number,
    format_percent,
    format_product_label,
    format_share_label,
)
from marketloom.functions.numbers import percent, rounded_ratio
from marketloom.functions.orders import (
    PURCHASED_AT,
    delivery_days,
    is_delivered,
    is_late,
    price_with_freight,
)
from marketloom.functions.times import (
    date_of,
    month_start,
    format_month,
    parse_timestamp_ntz,
)
from marketloom.operators.distributions import with_percent_of_total
from marketloom.operators.enrich import ENGLISH_CATEGORY, sum_revenue_by
from marketloom.reports.delivery import LATE, ON_TIME
from marketloom.sources import schemas
from marketloom.sources.shop import Source, open_extract, open_shop


def delivery_time_days(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each order's whole days from purchase to delivery, or null if undelivered."""
    return _select_order_columns(spark, source, delivery_days().alias("days"))


def fill_missing(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's delivery days as stored in the warehouse, with nulls filled with 0."""
    return _select_order_columns(spark, source, "delivery_time_days")


def approved_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Return whether each order has an approval timestamp."""
    return _select_order_columns(spark, source, "approved_flag")


def delivered_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Return whether each order has a delivery timestamp."""
    return _select_order_columns(spark, source, "delivered_flag")


def late_delivery_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Return whether each order arrived after its estimated delivery time."""
    return _select_order_columns(spark, source, "late_delivery_flag")


def month_label(spark: SparkSession, source: Source) -> DataFrame:
    """Format each order's purchase month as a string."""
    return _select_order_columns(
        spark, source, format_month(PURCHASED_AT).alias("month")
    )


def month_period(spark: SparkSession, source: Source) -> DataFrame:
    """Truncate each order's purchase date to the first day of the month."""
    return _select_order_columns(
        spark, source, month_start(PURCHASED_AT).alias("month")
    )


def calendar_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's purchase date."""
    return _select_order_columns(
        spark, source, date_of(PURCHASED_AT).alias("purchase_date")
    )


def case_label(spark: SparkSession, source: Source) -> DataFrame:
    """Label each order as late or on time, or null if undelivered."""
    label = F.when(is_late(), LATE).when(is_delivered(), ON_TIME)
    return _select_order_columns(spark, source, label.alias("punctuality"))


def cast_value(spark: SparkSession, source: Source) -> DataFrame:
    """Cast each order's delivered flag to boolean and its delivery days to string."""
    delivered = F.col("delivered_flag").cast("boolean").alias("delivered")
    days = F.col("delivery_time_days").cast("string").alias("days_text")
    return _select_order_columns(spark, source, delivered, days)


def parse_timestamp(spark: SparkSession, source: Source) -> DataFrame:
    """Extract and parse timestamp strings from the raw order files; invalid ones parse to null."""
    matches = F.regexp_extract_all(
        "line_text", F.lit(r"[1-9]\d{3}-\d\d-\d\d \d\d:\d\d:\d\d"), 0
    )
    lines = open_extract(spark, source).read(schemas.ORDER_FILES)
    return lines.select(
        "file_name", "line_no", F.explode(matches).alias("text")
    ).withColumn("moment", parse_timestamp_ntz("text", strict=False))


def item_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each item's price plus freight, or null if either is null."""
    items = open_shop(spark, source).items
    return items.select(
        "order_id", "order_item_id", price_with_freight().alias("revenue")
    )


def safe_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each item's price as a percentage of its freight, or null if freight is zero."""
    price_pct = percent("price", "freight_value").alias("price_pct_of_freight")
    return open_shop(spark, source).items.select("order_id", "order_item_id", price_pct)


def round_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each payment's instalment amount to the cent, rounding half away from zero."""
    instalment = rounded_ratio("payment_value", "payment_installments").alias(
        "instalment"
    )
    return open_shop(spark, source).payments.select(
        "order_id", "payment_sequential", instalment
    )


def null_test(spark: SparkSession, source: Source) -> DataFrame:
    """Count present and missing (null or NaN) latitudes per zip prefix."""
    geolocation = open_shop(spark, source).geolocation
    latitude = nan_to_null(geolocation.schema["geolocation_lat"])
    return geolocation.groupBy("geolocation_zip_code_prefix").agg(
        F.count(latitude).alias("present"),
        F.count_if(latitude.isNull()).alias("missing"),
    )


def mask_identifier(spark: SparkSession, source: Source) -> DataFrame:
    """Return each seller's masked ID and state."""
    sellers = open_shop(spark, source).sellers
    return sellers.select(mask_id("seller_id").alias("seller"), "seller_state")


def product_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's masked display label."""
    label = format_product_label("product_id", ENGLISH_CATEGORY).alias("product")
    return open_shop(spark, source).products.select("product_id", label)


def format_currency(spark: SparkSession, source: Source) -> DataFrame:
    """Format each seller's revenue with cents for a dashboard tile and without for a chart axis."""
    return sum_revenue_by(open_shop(spark, source).items, "seller_id").select(
        "seller_id",
        currency_text("revenue").alias("tile"),
        currency_text("revenue", decimals=0).alias("axis"),
    )


def format_metric(spark: SparkSession, source: Source) -> DataFrame:
    """Format each month's order row count and late delivery percentage as strings."""
    by_month = open_shop(spark, source).orders.groupBy(
        format_month(PURCHASED_AT).alias("month")
    )
    return by_month.agg(
        format_number(F.count("*")).alias("orders"),
        format_percent(
            rounded_ratio(F.sum("late_delivery_flag") * 100, F.count("*"))
        ).alias("late"),
    )


def share_label(spark: SparkSession, source: Source) -> DataFrame:
    """Build pie chart labels for customers by state, leaving small slices unlabelled."""
    state_counts = open_shop(spark, source).customers.groupBy("customer_state").count()
    label = format_share_label("share_pct").alias("label")
    return with_percent_of_total(state_counts, "count").select("customer_state", label)


def _select_order_columns(
    spark: SparkSession, source: Source, *columns: Column | str
) -> DataFrame:
    return open_shop(spark, source).orders.select("order_id", *columns)
