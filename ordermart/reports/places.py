"""Aggregate geolocation samples to one row per zip code prefix to prevent join fan-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import cleaned, state_code
from ordermart.operators.ordered import exact_median

ZIP_PREFIX = "zip_code_prefix"


def _filter_valid_samples(geolocation: DataFrame) -> DataFrame:
    samples = geolocation.toDF(
        *[column.removeprefix("geolocation_") for column in geolocation.columns]
    )
    return samples.filter(
        f"{ZIP_PREFIX} IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )


def area_coordinates(geolocation: DataFrame) -> DataFrame:
    """Return the exact median coordinates of each zip prefix's staged samples. Medians are robust to outliers."""
    axes = ["latitude", "longitude"]
    unpivoted = _filter_valid_samples(geolocation).unpivot(
        ZIP_PREFIX, axes, "axis", "degrees"
    )
    medians = exact_median(unpivoted, [ZIP_PREFIX, "axis"], "degrees")
    return medians.groupBy(ZIP_PREFIX).agg(
        *[
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
            for axis in axes
        ]
    )


def area_names(geolocation: DataFrame) -> DataFrame:
    """Return each zip prefix's `sample_count` and most frequent `city` and `state`, breaking ties lexicographically."""
    name_counts = (
        _filter_valid_samples(geolocation)
        .select(
            ZIP_PREFIX,
            cleaned("city").alias("city"),
            state_code("state").alias("state"),
        )
        .unpivot(ZIP_PREFIX, ["city", "state"], "kind", "name")
        .groupBy(ZIP_PREFIX, "kind", "name")
        .agg(F.count("*").alias("votes"))
    )

    def most_frequent_name(kind: str) -> Column:
        is_candidate = (F.col("kind") == kind) & F.col("name").isNotNull()
        return F.min(F.when(is_candidate, F.struct(-F.col("votes"), "name")))[
            "name"
        ].alias(kind)

    sample_count = F.sum(F.when(F.col("kind") == "city", F.col("votes"))).alias(
        "sample_count"
    )
    return name_counts.groupBy(ZIP_PREFIX).agg(
        sample_count, most_frequent_name("city"), most_frequent_name("state")
    )


def area_centres(geolocation: DataFrame) -> DataFrame:
    """Return the sample count, location, city and state of each zip prefix with valid coordinates."""
    centres = area_coordinates(geolocation).join(area_names(geolocation), ZIP_PREFIX)
    return centres.select(
        ZIP_PREFIX, "sample_count", "latitude", "longitude", "city", "state"
    )


def with_coordinates(df: DataFrame, role: str, coordinates: DataFrame) -> DataFrame:
    """Add `<role>_lat` and `<role>_lng` to customers or sellers by zip prefix. Unmatched rows get nulls."""
    join_key = f"{role}_{ZIP_PREFIX}"
    coordinate_lookup = coordinates.selectExpr(
        f"{ZIP_PREFIX} AS {join_key}",
        f"latitude AS {role}_lat",
        f"longitude AS {role}_lng",
    )
    return df.join(coordinate_lookup, join_key, "left")
