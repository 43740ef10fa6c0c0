"""Customer clustering: RFM segments and geographic delivery zones."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.numbers import clamped_log1p
from marketloom.functions.places import pad_zip_prefix
from marketloom.models.clustering import Centres, find_centres, nearest_centre
from marketloom.models.parameters import load_parameters, save_parameters
from marketloom.operators.joins import deduplicate_by_key
from marketloom.reports.customers import compute_rfm_metrics
from marketloom.reports.geography import compute_median_coordinates, filter_valid_points
from marketloom.runtime import materialize, new_scratch_path
from marketloom.sources.shop import Source, open_shop

NUM_SEGMENTS = 5
NUM_ZONES = 12
# Grid sizes in standard deviations and degrees. Smaller differences barely affect the centroids.
SEGMENT_GRID_SIZE = 0.05
ZONE_GRID_SIZE = 0.001

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


@dataclass
class Segmentation:
    """Scaling parameters and k-means centroids for log-transformed RFM metrics."""

    means: list[float]
    spreads: list[float]
    centres: Centres

    @classmethod
    def fit(
        cls, rfm_df: DataFrame, path: str, segments: int = NUM_SEGMENTS
    ) -> "Segmentation":
        """Fit the model on customer RFM metrics and save it to the directory ``path``."""
        log_features = [clamped_log1p(name) for name in _RFM_COLUMNS]
        means = [F.coalesce(F.avg(x), F.lit(0.0)) for x in log_features]
        stddevs = [
            F.when(F.min(x) < F.max(x), F.stddev_pop(x)).otherwise(0.0)
            for x in log_features
        ]
        scaling = rfm_df.agg(F.array(*means), F.array(*stddevs)).first()
        # Round so that run-to-run noise in floating-point sums does not affect k-means.
        model = cls(*([float(f"{x:.9g}") for x in values] for values in scaling), [])
        model.centres = find_centres(
            rfm_df, model.point(), F.lit(1), segments, SEGMENT_GRID_SIZE
        )
        save_parameters(rfm_df.sparkSession, path, asdict(model))
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        """Load a model saved by ``fit``."""
        return cls(**load_parameters(spark, path))

    def point(self) -> list[Column]:
        """Return the standardised feature columns. Zero-variance features are set to 0."""
        return [
            (clamped_log1p(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(
                _RFM_COLUMNS, self.means, self.spreads, strict=True
            )
        ]

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add a ``segment`` column identifying each customer's nearest centroid."""
        return rfm_df.withColumn(
            "segment", nearest_centre(F.array(*self.point()), self.centres)
        )


def get_customer_locations(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Return ``zip_prefix, customers, lat, lng`` for each geolocated prefix with customers."""
    return (
        deduplicate_by_key(customers, "customer_id", "customer_zip_code_prefix")
        .groupBy(pad_zip_prefix("customer_zip_code_prefix").alias("zip_prefix"))
        .agg(F.count("*").alias("customers"))
        .join(
            compute_median_coordinates(filter_valid_points(geolocation)).drop("points"),
            "zip_prefix",
        )
    )


def assign_zones(locations: DataFrame, zones: int = NUM_ZONES) -> DataFrame:
    """Cluster locations and add ``zone`` and its centroid, both weighted by customer count."""
    locations = materialize(locations)
    coordinates = [F.col("lat"), F.col("lng")]
    weight = F.col("customers")
    centroids = find_centres(locations, coordinates, weight, zones, ZONE_GRID_SIZE)
    assigned = locations.withColumn(
        "zone", nearest_centre(F.array(*coordinates), centroids)
    )
    zone_means = assigned.groupBy("zone").agg(
        *[
            (F.sum(F.col(axis) * weight) / F.sum(weight)).alias(f"centre_{axis}")
            for axis in ("lat", "lng")
        ]
    )
    # Safe to broadcast: there is only one row per zone.
    return assigned.join(F.broadcast(zone_means), "zone").select(
        *assigned.columns, "centre_lat", "centre_lng"
    )


def customer_segments(
    spark: SparkSession,
    source: Source,
    model: str | None = None,
    segments: int = NUM_SEGMENTS,
    retrain: bool = True,
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    shop = open_shop(spark, source)
    rfm_df = compute_rfm_metrics(shop.orders, shop.payments)
    path = model or new_scratch_path(spark, "segment-model")
    if retrain:
        return Segmentation.fit(rfm_df, path, segments).assign(rfm_df)
    return Segmentation.load(spark, path).assign(rfm_df)


def delivery_zones(
    spark: SparkSession, source: Source, zones: int = NUM_ZONES
) -> DataFrame:
    """Cluster customer zip prefixes into compact zones to identify candidate depot locations."""
    shop = open_shop(spark, source)
    return assign_zones(get_customer_locations(shop.customers, shop.geolocation), zones)
