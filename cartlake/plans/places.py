"""Aggregate raw geolocation points into one coordinate pair, city and state per zip prefix."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    posexplode,
    struct,
    trim,
    upper,
    when,
    zeroifnull,
)

from cartlake.functions.text import fold_name
from cartlake.lake import Lake
from cartlake.marketplace import Marketplace
from cartlake.operators.joins import lookup_join
from cartlake.operators.ranking import medians
from cartlake.operators.skew import split_off_hot_groups
from cartlake.operators.stacking import union_by_name
from cartlake.sources.parquet_files import write_parquet


def compute_prefix_coordinates(market: Marketplace) -> DataFrame:
    """Return `latitude`, `longitude` and `point_count` for each `zip_prefix` with a complete coordinate pair.

    Coordinates are the median of the distinct points, which is robust to outliers.
    """
    return union_by_name(
        _median_coordinates(points, groups_fit)
        for points, groups_fit in _split_distinct_points(market)
    )


def with_coordinates(
    parties: DataFrame, coordinates: DataFrame, role: str
) -> DataFrame:
    """Add `<role>_lat` and `<role>_lng` to customers or sellers, null if their zip prefix has no coordinates."""
    role_coordinates = coordinates.select(
        col("zip_prefix").alias(f"{role}_zip_code_prefix"),
        col("latitude").alias(f"{role}_lat"),
        col("longitude").alias(f"{role}_lng"),
    )
    return lookup_join(parties, role_coordinates, f"{role}_zip_code_prefix")


def count_parties_by_prefix(
    parties: DataFrame, coordinates: DataFrame, role: str
) -> DataFrame:
    """Count customers or sellers per zip prefix as `<role>_count`, keeping only prefixes with coordinates."""
    by_prefix = parties.groupBy(col(f"{role}_zip_code_prefix").alias("zip_prefix"))
    return by_prefix.agg(count("*").alias(f"{role}_count")).join(
        coordinates.drop("point_count"), "zip_prefix"
    )


def zip_prefix_dimension(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the silver zip prefix lookup table, with one row per prefix to avoid join fan-out.

    City and state are the most frequent values for each prefix after normalizing spelling variants. Ties
    go to the value that sorts first.
    """
    prefixes = union_by_name(
        _most_common_names(points).join(
            _median_coordinates(points, groups_fit), "zip_prefix", "left"
        )
        for points, groups_fit in _split_distinct_points(Marketplace(spark, data_dir))
    )
    dimension = prefixes.select(
        "zip_prefix",
        zeroifnull("point_count").alias("point_count"),
        "latitude",
        "longitude",
        "city",
        "state",
    )
    return write_parquet(dimension, Lake.at(spark, lake_root).silver("zip_prefixes"))


def _split_distinct_points(market: Marketplace) -> Iterator[tuple[DataFrame, bool]]:
    """Yield deduplicated points separately for non-skewed prefixes, which need only one shuffle, and hot prefixes."""
    points = market.table("geolocation").toDF(
        "zip_prefix", "latitude", "longitude", "city", "state"
    )
    for subset, groups_fit in split_off_hot_groups(
        points.where(isnotnull("zip_prefix")), "zip_prefix"
    ):
        yield subset.distinct(), groups_fit


def _median_coordinates(points: DataFrame, groups_fit: bool) -> DataFrame:
    axes = ["latitude", "longitude"]
    coordinates = points.dropna(subset=axes).select(
        "zip_prefix", posexplode(array(axes)).alias("axis", "degrees")
    )
    median = (col("lower_median") + col("upper_median")) / 2
    return (
        medians(coordinates, ["zip_prefix", "axis"], "degrees", groups_fit=groups_fit)
        .groupBy("zip_prefix")
        .agg(
            F.max("value_count").alias("point_count"),
            *(
                F.max(when(col("axis") == i, median)).alias(axis)
                for i, axis in enumerate(axes)
            ),
        )
    )


def _most_common_names(points: DataFrame) -> DataFrame:
    normalized = {"city": fold_name("city"), "state": upper(trim("state"))}
    name_counts = (
        points.groupBy("zip_prefix", *normalized)
        .count()
        .withColumns(normalized)
        .select(
            "zip_prefix", "count", posexplode(array(*normalized)).alias("kind", "name")
        )
        .groupBy("zip_prefix", "kind", "name")
        .agg(F.sum("count").alias("votes"))
    )
    sort_key = when(col("name") != "", struct(-col("votes"), "name"))
    return name_counts.groupBy("zip_prefix").agg(
        *(
            F.min(when(col("kind") == i, sort_key))["name"].alias(column)
            for i, column in enumerate(normalized)
        )
    )
