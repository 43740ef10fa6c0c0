"""Estimate freight values, since items with missing freight drop out of all revenue metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import flag
from marketloom.functions.numbers import clamped_log1p
from marketloom.functions.times import wall_clock
from marketloom.models.parameters import TRAINING_CUTOFF
from marketloom.models.tabular import TabularModel
from marketloom.operators.joins import lookup_join, deduplicate_by_key
from marketloom.reports.geography import geocode_customers_and_sellers, route_km
from marketloom.runtime import materialize, new_scratch_path
from marketloom.sources.shop import Source, open_shop

NUMERIC_FEATURES = (
    "log_price",
    "root_price",
    "weight",
    "log_weight",
    "volume",
    "km",
    "log_km",
)
_ITEM_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "freight_value",
)
_DIMENSION_COLUMNS = ("product_length_cm", "product_height_cm", "product_width_cm")


def build_item_features(
    items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    geocoded_customers: DataFrame,
    geocoded_sellers: DataFrame,
) -> DataFrame:
    """Return one row per input item row with price, product and route features."""
    unique_orders = deduplicate_by_key(orders, "order_id", "customer_id")
    order_customers = lookup_join(unique_orders, geocoded_customers, "customer_id")
    product_sizes = deduplicate_by_key(
        products, "product_id", "product_weight_g", *_DIMENSION_COLUMNS
    )
    enriched = lookup_join(
        lookup_join(items, product_sizes, "product_id"), geocoded_sellers, "seller_id"
    )
    length, height, width = (F.col(name).cast("double") for name in _DIMENSION_COLUMNS)
    price = F.abs(F.col("price").cast("double"))
    feature_exprs = {
        "log_price": clamped_log1p(price),
        "root_price": F.sqrt(price),
        "weight": F.col("product_weight_g"),
        "log_weight": clamped_log1p("product_weight_g"),
        "volume": length * height * width,
        "log_km": clamped_log1p("km"),
    }
    features_df = (
        lookup_join(enriched, order_customers, "order_id")
        .withColumn("km", route_km())
        .withColumns(feature_exprs)
    )
    return features_df.select(*_ITEM_COLUMNS, "shipping_limit_date", *NUMERIC_FEATURES)


def is_training_item(cutoff: date) -> Column:
    """Return whether an item has a freight value and was due before the cutoff; never null."""
    is_before_cutoff = F.col("shipping_limit_date") < wall_clock(cutoff)
    return flag(F.isnotnull("freight_value") & is_before_cutoff) == 1


def train_freight_model(
    features_df: DataFrame, cutoff: date, path: str
) -> TabularModel:
    """Train a freight regression on items with a shipping deadline before the cutoff."""
    training_items = features_df.filter(is_training_item(cutoff))
    train_df = training_items.withColumn("label", F.col("freight_value").cast("double"))
    return TabularModel.fit(train_df, path, NUMERIC_FEATURES)


def predict_freight(model: TabularModel, features_df: DataFrame) -> DataFrame:
    """Return the items with ``predicted_freight``, which is never null or negative."""
    prediction = F.greatest("prediction", F.lit(0.0)).alias("predicted_freight")
    return model.predict(features_df).select(*_ITEM_COLUMNS, prediction)


def freight_value_model(
    spark: SparkSession,
    source: Source,
    model: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Predict freight for items that have no freight value or were not due before the cutoff."""
    shop = open_shop(spark, source)
    features_df = build_item_features(
        shop.items, shop.catalogue, shop.orders, *geocode_customers_and_sellers(shop)
    )
    path = model or new_scratch_path(spark, "freight-model")
    if retrain:
        features_df = materialize(features_df)
        fitted_model = train_freight_model(features_df, cutoff, path)
    else:
        fitted_model = TabularModel.load(spark, path)
    return predict_freight(fitted_model, features_df.filter(~is_training_item(cutoff)))
