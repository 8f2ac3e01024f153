"""Cluster customers by purchasing behavior and by location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, lit, log1p, stddev_pop, when

from cartlake.marketplace import Marketplace
from cartlake.operators.clustering import find_centers, nearest_center
from cartlake.plans.places import count_parties_by_prefix, compute_prefix_coordinates
from cartlake.reports.customers import compute_buyer_rfm
from cartlake.workspace import pin

_RFM_COLUMNS = ("recency_days", "order_count", "paid_cents")


def delivery_hub_clusters(
    spark: SparkSession, data_dir: str, hubs: int = 8
) -> DataFrame:
    """Propose delivery hubs by clustering customer locations, and assign each customer zip prefix to its nearest hub.

    Each hub is the centroid of its customers' coordinates. Distances are measured in degrees.
    """
    market = Marketplace(spark, data_dir)
    zip_prefixes = pin(
        count_parties_by_prefix(
            market.customers("customer_zip_code_prefix"),
            compute_prefix_coordinates(market),
            "customer",
        )
    )
    feature_columns = ["latitude", "longitude"]
    centers = find_centers(
        zip_prefixes, feature_columns, col("customer_count"), hubs, tolerance=1e-7
    )
    hub_location = get(
        lit([list(center) for center in centers]).cast("array<array<double>>"), "hub"
    )
    return zip_prefixes.withColumn(
        "hub", nearest_center(feature_columns, centers)
    ).select(
        col("zip_prefix").alias("customer_zip_code_prefix"),
        "customer_count",
        "hub",
        hub_location[0].alias("hub_lat"),
        hub_location[1].alias("hub_lng"),
    )


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM).

    Features are log-transformed and scaled to unit standard deviation, so that they carry equal weight and an
    outlier such as a reseller does not get its own segment.
    """
    buyers = compute_buyer_rfm(Marketplace(spark, data_dir))
    log_features = {
        f"scaled_{name}": log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS
    }
    # Detect constant features with min and max, since floating-point error can give them a nonzero standard deviation.
    stddevs = buyers.agg(
        *(
            when(F.min(value) < F.max(value), stddev_pop(value))
            for value in log_features.values()
        )
    ).first()
    scaled_df = buyers.withColumns(
        {
            name: value / stddev if stddev else lit(0.0)
            for (name, value), stddev in zip(log_features.items(), stddevs)
        }
    )
    centers = find_centers(
        scaled_df, list(log_features), lit(1), segments, tolerance=1e-3
    )
    return scaled_df.select(
        "customer_id",
        *_RFM_COLUMNS,
        nearest_center(list(log_features), centers).alias("segment"),
    )
