"""Zip prefix geocoding and delivery performance by distance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.numbers import percent
from marketloom.functions.orders import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    delivery_days,
    is_late,
)
from marketloom.functions.places import (
    clean_city,
    clean_state,
    great_circle_km,
    pad_zip_prefix,
)
from marketloom.operators.enrich import get_shipments
from marketloom.operators.joins import lookup_join, deduplicate_by_key
from marketloom.operators.quantiles import compute_medians
from marketloom.runtime import materialize
from marketloom.sources.shop import Source, open_shop
from marketloom.sources.star_schema import Shop

DISTANCE_BAND_KM = 100


def filter_valid_points(geolocation: DataFrame) -> DataFrame:
    """Return ``zip_prefix, lat, lng, city, state`` for in-range coordinates other than (0, 0)."""
    points = geolocation.select(
        pad_zip_prefix("geolocation_zip_code_prefix").alias("zip_prefix"),
        *[
            F.col(f"geolocation_{name}").alias(name)
            for name in ("lat", "lng", "city", "state")
        ],
    )
    lat, lng = F.col("lat"), F.col("lng")
    in_range = lat.between(-90, 90) & lng.between(-180, 180)
    return points.filter(
        F.isnotnull("zip_prefix") & in_range & ((lat != 0) | (lng != 0))
    )


def compute_median_coordinates(points: DataFrame) -> DataFrame:
    """Return ``zip_prefix, points, lat, lng`` with the median coordinates of each prefix.

    Exact medians are robust to outliers such as swapped or sign-flipped coordinates.
    """
    return compute_medians(points, "zip_prefix", ["lat", "lng"]).withColumnRenamed(
        "rows", "points"
    )


def get_most_frequent_names(points: DataFrame) -> DataFrame:
    """Return the most frequent cleaned ``city`` and ``state`` for each ``zip_prefix``.

    Ties are broken alphabetically. Raw spellings are counted before cleaning, so each is cleaned
    only once per prefix.
    """
    name_counts = (
        points.groupBy("zip_prefix", "city", "state")
        .count()
        .withColumns({"city": clean_city("city"), "state": clean_state("state")})
        .unpivot(["zip_prefix", "count"], ["city", "state"], "field", "name")
        .filter(F.isnotnull("name"))
        .groupBy("zip_prefix", "field", "name")
        .agg((-F.sum("count")).alias("rarity"))
    )
    sort_key = F.struct("rarity", "name")
    return name_counts.groupBy("zip_prefix").agg(
        *[
            F.min(F.when(F.col("field") == f, sort_key))["name"].alias(f)
            for f in ("city", "state")
        ]
    )


def summarize_zip_prefixes(geolocation: DataFrame) -> DataFrame:
    """Return ``zip_prefix, points, lat, lng, city, state`` for each prefix with a valid point."""
    points = filter_valid_points(geolocation)
    return compute_median_coordinates(points).join(
        get_most_frequent_names(points), "zip_prefix", "left"
    )


def locate(entities: DataFrame, role: str, zip_coords: DataFrame) -> DataFrame:
    """Deduplicate and geocode customers or sellers: ``ROLE_id, ROLE_state, ROLE_lat, ROLE_lng``."""
    prefix_col = f"{role}_zip_code_prefix"
    state_col = f"{role}_state"
    deduplicated = deduplicate_by_key(entities, f"{role}_id", prefix_col, state_col)
    geocoded = lookup_join(
        deduplicated.withColumn("zip_prefix", pad_zip_prefix(prefix_col)),
        zip_coords,
        "zip_prefix",
    )
    coordinates = [F.col(axis).alias(f"{role}_{axis}") for axis in ("lat", "lng")]
    return geocoded.select(f"{role}_id", state_col, *coordinates)


def geocode_customers_and_sellers(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """Return ``(customers, sellers)``, geocoded by zip prefix."""
    zip_coords = materialize(
        compute_median_coordinates(filter_valid_points(shop.geolocation))
    )
    return locate(shop.customers, "customer", zip_coords), locate(
        shop.sellers, "seller", zip_coords
    )


def route_km() -> Column:
    """Return the great-circle distance in km between a geocoded seller and customer."""
    return great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")


def distance_band(width_km: int) -> Column:
    """Round ``route_km`` down to a multiple of ``width_km``."""
    return (F.floor(route_km() / width_km) * width_km).cast("int")


def summarize_delivery_by_distance(
    orders: DataFrame,
    items: DataFrame,
    geocoded_customers: DataFrame,
    geocoded_sellers: DataFrame,
    band_km: int = DISTANCE_BAND_KM,
) -> DataFrame:
    """Compute delivery days and late rate per distance band, over distinct order-seller pairs."""
    delivered = (
        deduplicate_by_key(
            orders,
            "order_id",
            "customer_id",
            PURCHASED_AT,
            DELIVERED_AT,
            ESTIMATED_DELIVERY_AT,
        )
        .select(
            "order_id",
            "customer_id",
            delivery_days().alias("days"),
            is_late().alias("late"),
        )
        .filter(F.isnotnull("days"))
    )
    destinations = lookup_join(delivered, geocoded_customers, "customer_id")
    origins = lookup_join(get_shipments(items), geocoded_sellers, "seller_id")
    return (
        lookup_join(origins, destinations, "order_id", "inner")
        .groupBy(distance_band(band_km).alias("band_km"))
        .agg(
            F.count("*").alias("shipments"),
            F.avg("days").alias("avg_delivery_days"),
            percent(F.count_if("late"), F.count("*")).alias("late_pct"),
        )
    )


def zip_prefix_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Report the median coordinates and most frequent city and state for each zip prefix."""
    return summarize_zip_prefixes(open_shop(spark, source).geolocation)


def delivery_by_distance(
    spark: SparkSession, source: Source, band_km: int = DISTANCE_BAND_KM
) -> DataFrame:
    """Report average delivery days and late rate by seller-to-customer distance."""
    shop = open_shop(spark, source)
    return summarize_delivery_by_distance(
        shop.orders, shop.items, *geocode_customers_and_sellers(shop), band_km
    )
