"""Predict missing product categories from weight, size and price."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.models.discriminant import Discriminant
from marketloom.operators.enrich import LOCAL_CATEGORY
from marketloom.operators.joins import deduplicate_by_key
from marketloom.runtime import materialize, new_scratch_path
from marketloom.sources.shop import Source, open_shop

# Products whose ID ends in one of these characters form the holdout set for measuring accuracy.
HOLDOUT_ID_SUFFIXES = "012"

ATTRIBUTES = (
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def build_product_features(products: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per product with ``actual_category`` and log-scaled attributes and price."""
    prices = items.groupBy("product_id").agg(F.avg(F.log("price")).alias("price"))
    return (
        deduplicate_by_key(products, "product_id", LOCAL_CATEGORY, *ATTRIBUTES)
        .withColumns({name: F.log(name) for name in ATTRIBUTES})
        .withColumnRenamed(LOCAL_CATEGORY, "actual_category")
        .join(prices, "product_id", "left")
    )


def is_training_example(holdout_suffixes: str) -> Column:
    """Return true for labelled products outside the holdout set."""
    is_holdout = F.right("product_id", F.lit(1)).isin(list(holdout_suffixes))
    return F.isnotnull("actual_category") & ~is_holdout


def train_category_model(train_df: DataFrame, path: str) -> Discriminant:
    """Train a category classifier on product features and save it to ``path``."""
    return Discriminant.fit(train_df, path, "actual_category", [*ATTRIBUTES, "price"])


def predict_categories(model: Discriminant, features_df: DataFrame) -> DataFrame:
    """Score products and return ``product_id, actual_category, predicted_category``."""
    prediction = F.col("prediction").alias("predicted_category")
    return model.predict(features_df).select(
        "product_id", "actual_category", prediction
    )


def product_category_model(
    spark: SparkSession,
    source: Source,
    model: str | None = None,
    holdout_suffixes: str = HOLDOUT_ID_SUFFIXES,
    retrain: bool = True,
) -> DataFrame:
    """Predict the category of each unlabelled or holdout product."""
    shop = open_shop(spark, source)
    features_df = materialize(build_product_features(shop.catalogue, shop.items))
    is_training = is_training_example(holdout_suffixes)
    path = model or new_scratch_path(spark, "category-model")
    if retrain:
        fitted_model = train_category_model(features_df.filter(is_training), path)
    else:
        fitted_model = Discriminant.load(spark, path)
    return predict_categories(fitted_model, features_df.filter(~is_training))
