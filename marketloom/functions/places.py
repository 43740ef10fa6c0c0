"""Address normalisation and geographic distance."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName, as_column

ZIP_PREFIX_LENGTH = 5
EARTH_RADIUS_KM = 6371.0


def pad_zip_prefix(prefix: ColumnOrName) -> Column:
    """Left-pad a zip prefix to restore its leading zeros. Longer prefixes are not truncated."""
    return F.lpad(prefix, F.greatest(F.length(prefix), F.lit(ZIP_PREFIX_LENGTH)), "0")


def clean_state(state: ColumnOrName) -> Column:
    """Trim and uppercase a state code."""
    return F.upper(F.trim(state))


def clean_city(city: ColumnOrName) -> Column:
    """Trim, lowercase and strip accents from a city name in any Unicode normalisation form."""
    # Spark has no normalisation function, so use its bundled ICU library for NFD decomposition.
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("decompose"),
        F.lower(F.trim(city)),
        F.lit(False),
    )
    return F.when(F.isnotnull(city), F.regexp_replace(decomposed, r"\p{M}", ""))


def great_circle_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine distance in km from coordinates in degrees; null if any is null."""

    def haversine(angle_a: ColumnOrName, angle_b: ColumnOrName) -> Column:
        return (1 - F.cos(F.radians(as_column(angle_b) - as_column(angle_a)))) / 2

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    half_chord = F.sqrt(
        haversine(lat_a, lat_b) + cos_lat_product * haversine(lng_a, lng_b)
    )
    # For antipodal points, rounding error can push the half chord above 1, where asin returns NaN.
    return F.nanvl(F.asin(half_chord), F.lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)
