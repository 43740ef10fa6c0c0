"""Forecast daily orders per state from the marketplace's trend and weekly seasonality.

Most states have too few daily orders to estimate their own trend. The forecast is therefore
top-down: trend and seasonality are fitted across all states, and the total is allocated by each
state's recent share of orders.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.numbers import safe_divide
from marketloom.functions.orders import PURCHASED_AT
from marketloom.functions.times import date_of
from marketloom.operators.enrich import with_customer_state
from marketloom.operators.joins import deduplicate_by_key
from marketloom.runtime import materialize, new_scratch_path
from marketloom.sources import files
from marketloom.sources.parquet_files import replace_table
from marketloom.sources.shop import Source, open_shop

logger = logging.getLogger(__name__)

FORECAST_TABLE = "daily_order_forecast"
ERROR_TABLE = "forecast_error"

FORECAST_START = date(2024, 6, 3)
FORECAST_DAYS = 28
# Trailing window for the level. The trend is the change from the preceding window of equal length.
LEVEL_WEEKS = 8
# Fraction of the trend to extrapolate, because trends rarely persist.
TREND_DAMPING = 0.7
# Half-life of an order's exponentially decaying weight in the state and weekday shares.
HALF_LIFE_DAYS = 365


def daily_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return daily counts as ``state, purchase_date, orders``, omitting days with no orders."""
    unique_orders = deduplicate_by_key(orders, "order_id", "customer_id", PURCHASED_AT)
    return (
        with_customer_state(unique_orders.filter(F.isnotnull(PURCHASED_AT)), customers)
        .groupBy("customer_state", date_of(PURCHASED_AT))
        .count()
        .toDF("state", "purchase_date", "orders")
    )


def forecast_state_orders(daily_counts: DataFrame, start: date, days: int) -> DataFrame:
    """Return ``state, purchase_date, forecast_orders`` from ``start``, using only earlier data."""
    age, orders = F.col("age"), F.col("orders")
    history = (
        daily_counts.withColumn("age", F.datediff(F.lit(start), "purchase_date"))
        .filter(age > 0)
        .withColumn("weight", orders * F.pow(0.5, age / HALF_LIFE_DAYS))
    )
    totals = _forecast_totals(history, days).scalar()
    share = F.coalesce(
        safe_divide("weight", history.agg(F.sum("weight")).scalar()), F.lit(0.0)
    )
    return (
        history.groupBy("state")
        .agg(F.sum("weight").alias("weight"))
        .select("state", share.alias("share"), totals.alias("totals"))
        .select("state", "share", F.posexplode("totals").alias("day", "total"))
        .select(
            "state",
            F.date_add(F.lit(start), "day").alias("purchase_date"),
            (F.col("share") * F.col("total")).alias("forecast_orders"),
        )
    )


def _forecast_totals(history: DataFrame, days: int) -> DataFrame:
    """Return a single row with an array of marketplace-wide order forecasts, one per day."""
    age = F.col("age")
    orders = F.col("orders")
    weight = F.col("weight")
    window_days = LEVEL_WEEKS * 7

    def sum_if(value: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    level = sum_if(orders, age <= window_days) / F.least(F.max(age), F.lit(window_days))
    previous_level = (
        sum_if(orders, age.between(window_days + 1, 2 * window_days)) / window_days
    )
    growth = F.when(
        F.max(age) >= 2 * window_days, (level - previous_level) / window_days
    ).otherwise(0)
    seasonality = [
        safe_divide(sum_if(weight, F.pmod(-age, 7) == day) * 7, F.sum(weight))
        for day in range(7)
    ]
    components = history.agg(
        level.alias("level"),
        (growth * TREND_DAMPING).alias("growth"),
        F.array(*seasonality).alias("rhythm"),
    )

    def forecast_day(day: Column) -> Column:
        trend = F.col("level") + F.col("growth") * (day + (window_days + 1) / 2)
        return F.greatest(trend * F.get("rhythm", F.pmod(day, 7)), F.lit(0.0))

    return components.select(
        F.transform(F.sequence(F.lit(0), F.lit(days - 1)), forecast_day)
    )


def with_actuals(forecast: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Join ``actual_orders`` onto each forecast row, defaulting to 0."""
    join_key = F.struct("state", "purchase_date").alias("cell")
    actual = F.coalesce("orders", F.lit(0)).alias("actual_orders")
    return (
        forecast.select("*", join_key)
        .join(daily_counts.select(join_key, "orders"), "cell", "left")
        .select("state", "purchase_date", actual, "forecast_orders")
    )


def forecast_error(backtest: DataFrame) -> DataFrame:
    """Compute ``rmse, mae, bias`` over all states and days."""
    error = F.col("forecast_orders") - F.col("actual_orders")
    return backtest.agg(
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
    )


def daily_order_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    start: date = FORECAST_START,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast daily orders per state, then write the forecast with actuals and its error metrics."""
    shop = open_shop(spark, source)
    output_dir = output or new_scratch_path(spark, "forecast")
    daily_counts = materialize(daily_orders(shop.orders, shop.customers))
    forecast = with_actuals(
        forecast_state_orders(daily_counts, start, days), daily_counts
    )
    backtest = replace_table(forecast, files.join(output_dir, FORECAST_TABLE))
    metrics = replace_table(
        forecast_error(backtest), files.join(output_dir, ERROR_TABLE)
    )
    logger.info(
        "Forecast error over the %d days from %s: %s",
        days,
        start,
        metrics.first().asDict(),
    )
    return backtest
