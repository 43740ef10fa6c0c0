"""Predict each customer's repeat-purchase propensity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import flag
from marketloom.functions.numbers import clamped_log1p, money_or_zero
from marketloom.functions.orders import PURCHASED_AT
from marketloom.functions.times import DAY, elapsed, wall_clock
from marketloom.models.parameters import TRAINING_CUTOFF
from marketloom.models.tabular import TabularModel
from marketloom.reports.customers import get_purchases_with_payments
from marketloom.runtime import materialize, new_scratch_path
from marketloom.sources.shop import Source, open_shop

PREDICTION_HORIZON = timedelta(days=180)

NUMERIC_FEATURES = ("recency", "log_recency", "log_tenure", "log_orders", "log_spent")


def build_customer_features(purchases: DataFrame, *snapshot_dates: date) -> DataFrame:
    """Build point-in-time features and the ``bought_again`` label for existing customers.

    The result has one row per customer and snapshot date (``moment``).
    """
    age = F.col("age")
    past_order_age = F.when(age > 0, age)
    past_spend = F.when(age > 0, F.col("payment_value"))
    is_within_horizon = (age <= 0) & (age > -PREDICTION_HORIZON.days)
    return (
        purchases.withColumn(
            "moment", F.explode(F.array(*map(wall_clock, snapshot_dates)))
        )
        .withColumn("age", elapsed(PURCHASED_AT, "moment", DAY))
        .groupBy("customer_id", "moment")
        .agg(
            F.min(past_order_age).alias("recency"),
            clamped_log1p(F.min(past_order_age)).alias("log_recency"),
            clamped_log1p(F.max(past_order_age)).alias("log_tenure"),
            clamped_log1p(F.count(past_order_age)).alias("log_orders"),
            clamped_log1p(money_or_zero(F.sum(past_spend))).alias("log_spent"),
            F.max(flag(is_within_horizon)).alias("bought_again"),
        )
        .filter(F.isnotnull("recency"))
    )


def train_propensity_model(features_df: DataFrame, path: str) -> TabularModel:
    """Train a ``bought_again`` classifier on snapshots whose prediction horizon has elapsed."""
    train_df = features_df.withColumn("label", F.col("bought_again").cast("double"))
    return TabularModel.fit(train_df, path, NUMERIC_FEATURES, logistic=True)


def predict_propensity(model: TabularModel, features_df: DataFrame) -> DataFrame:
    """Score customers and return ``customer_id, bought_again, propensity``."""
    propensity = F.col("prediction").alias("propensity")
    return model.predict(features_df).select("customer_id", "bought_again", propensity)


def repeat_purchase_propensity(
    spark: SparkSession,
    source: Source,
    model: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Predict each existing customer's probability of buying within 180 days of the cutoff.

    The model is trained on a snapshot from 180 days earlier, so no data from after the cutoff
    leaks into training.
    """
    shop = open_shop(spark, source)
    purchases = get_purchases_with_payments(shop.orders, shop.payments)
    features_df = materialize(
        build_customer_features(purchases, cutoff - PREDICTION_HORIZON, cutoff)
    )
    is_current = F.col("moment") == wall_clock(cutoff)
    path = model or new_scratch_path(spark, "propensity-model")
    if retrain:
        fitted_model = train_propensity_model(features_df.filter(~is_current), path)
    else:
        fitted_model = TabularModel.load(spark, path)
    return predict_propensity(fitted_model, features_df.filter(is_current))
