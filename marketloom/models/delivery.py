"""Predict delivery duration and late-delivery risk at purchase time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.numbers import clamped_log1p
from marketloom.functions.orders import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    delivery_days,
    is_late,
)
from marketloom.functions.places import clean_state
from marketloom.functions.times import DAY, date_of, elapsed, wall_clock
from marketloom.models.parameters import TRAINING_CUTOFF
from marketloom.models.tabular import TabularModel
from marketloom.operators.joins import lookup_join, deduplicate_by_key
from marketloom.reports.geography import geocode_customers_and_sellers, route_km
from marketloom.runtime import materialize, new_scratch_path
from marketloom.sources.shop import Source, open_shop

NUMERIC_FEATURES = ("log_promised_days", "km", "log_km", "log_items", "several_sellers")
CATEGORICAL_FEATURES = ("seller_id", "destination", "season", "weekday")
# Lost parcels take months. Cap them at this multiple of the promised delivery time so these
# outliers do not dominate the estimate for a seller or state.
MAX_OVERRUN = 2.0


def build_order_features(
    orders: DataFrame,
    items: DataFrame,
    geocoded_customers: DataFrame,
    geocoded_sellers: DataFrame,
) -> DataFrame:
    """Return one row per order with its outcome timestamps and the features known at purchase.

    Each order is attributed to the seller of its first item.
    """
    first_item = F.when(
        F.isnotnull("seller_id"), F.struct("order_item_id", "seller_id")
    )
    item_stats = items.groupBy("order_id").agg(
        F.min(first_item)["seller_id"].alias("seller_id"),
        F.log(F.count("*")).alias("log_items"),
        (F.min("seller_id") < F.max("seller_id")).cast("int").alias("several_sellers"),
    )
    valid_orders = (
        deduplicate_by_key(
            orders,
            "order_id",
            "customer_id",
            PURCHASED_AT,
            DELIVERED_AT,
            ESTIMATED_DELIVERY_AT,
        )
        .filter(F.isnotnull(PURCHASED_AT))
        .join(item_stats, "order_id", "left")
    )
    enriched = lookup_join(
        lookup_join(valid_orders, geocoded_sellers, "seller_id"),
        geocoded_customers,
        "customer_id",
    )
    feature_exprs = {
        "log_promised_days": clamped_log1p(
            elapsed(PURCHASED_AT, ESTIMATED_DELIVERY_AT, DAY)
        ),
        "log_km": clamped_log1p("km"),
        "destination": clean_state("customer_state"),
        "season": F.month(date_of(PURCHASED_AT)),
        "weekday": F.weekday(date_of(PURCHASED_AT)),
    }
    timestamp_cols = (PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT)
    features_df = enriched.withColumn("km", route_km()).withColumns(feature_exprs)
    return features_df.select(
        "order_id", *timestamp_cols, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
    )


def train_lateness_model(
    features_df: DataFrame, cutoff: date, path: str
) -> TabularModel:
    """Train a late-delivery classifier on orders completed before the cutoff."""
    train_df = _completed_before(features_df, cutoff).withColumn(
        "label", is_late().cast("double")
    )
    return TabularModel.fit(
        train_df,
        path,
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        logistic=True,
        effect_on="overrun",
    )


def train_duration_model(
    features_df: DataFrame, cutoff: date, path: str
) -> TabularModel:
    """Train a regression on log delivery time, so predictions reflect a typical delivery."""
    train_df = _completed_before(features_df, cutoff).withColumn(
        "label", _log_delivery_days()
    )
    return TabularModel.fit(
        train_df, path, NUMERIC_FEATURES, CATEGORICAL_FEATURES, effect_on="overrun"
    )


def predict_lateness(model: TabularModel, features_df: DataFrame) -> DataFrame:
    """Return ``order_id, late, risk``, where ``late`` is the actual outcome, if known."""
    return model.predict(features_df).select(
        "order_id",
        is_late().cast("int").alias("late"),
        F.col("prediction").alias("risk"),
    )


def predict_duration(model: TabularModel, features_df: DataFrame) -> DataFrame:
    """Score orders and return ``order_id, actual_days, predicted_days``."""
    # Actual durations are floored to whole days, which loses half a day on average.
    days = F.greatest(F.expm1("prediction") - 0.5, F.lit(0.0))
    return model.predict(features_df).select(
        "order_id", delivery_days().alias("actual_days"), days.alias("predicted_days")
    )


def _log_delivery_days() -> Column:
    return clamped_log1p(elapsed(PURCHASED_AT, DELIVERED_AT, DAY))


def _completed_before(features_df: DataFrame, cutoff: date) -> DataFrame:
    """Filter to orders completed before the cutoff and add ``overrun``.

    ``overrun`` is the capped log ratio of actual to promised delivery time. The promised time
    already accounts for distance.
    """
    cutoff_ts = wall_clock(cutoff)
    overrun = _log_delivery_days() - F.col("log_promised_days")
    cap = F.log(F.lit(MAX_OVERRUN))
    completed = features_df.filter(
        (F.col(PURCHASED_AT) < cutoff_ts) & (F.col(DELIVERED_AT) < cutoff_ts)
    )
    return completed.withColumn(
        "overrun", F.when(overrun > cap, cap).otherwise(overrun)
    )


def _load_order_features(
    spark: SparkSession, source: Source, for_training: bool
) -> DataFrame:
    """Build order features, materializing them for training, which takes several passes.

    Scoring-only runs stay lazy, so features are computed only for the scored rows.
    """
    shop = open_shop(spark, source)
    features_df = build_order_features(
        shop.orders, shop.items, *geocode_customers_and_sellers(shop)
    )
    return materialize(features_df) if for_training else features_df


def late_delivery_risk(
    spark: SparkSession,
    source: Source,
    model: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Predict the late-delivery probability for each order placed on or after the cutoff."""
    features_df = _load_order_features(spark, source, retrain)
    path = model or new_scratch_path(spark, "lateness-model")
    fitted_model = (
        train_lateness_model(features_df, cutoff, path)
        if retrain
        else TabularModel.load(spark, path)
    )
    return predict_lateness(
        fitted_model, features_df.filter(F.col(PURCHASED_AT) >= wall_clock(cutoff))
    )


def delivery_days_model(
    spark: SparkSession,
    source: Source,
    model: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Predict the delivery time in days for each order placed on or after the cutoff."""
    features_df = _load_order_features(spark, source, retrain)
    path = model or new_scratch_path(spark, "duration-model")
    fitted_model = (
        train_duration_model(features_df, cutoff, path)
        if retrain
        else TabularModel.load(spark, path)
    )
    return predict_duration(
        fitted_model, features_df.filter(F.col(PURCHASED_AT) >= wall_clock(cutoff))
    )
