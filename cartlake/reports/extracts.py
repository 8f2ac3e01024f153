"""Small, representative extracts for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, lit, xxhash64

from cartlake.lake import Lake
from cartlake.marketplace import Marketplace
from cartlake.operators.running import group_sum, running_count, with_window_measures
from cartlake.session import run_concurrently
from cartlake.sources.parquet_files import write_parquet


def stratified_order_sample(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ceil(n / `one_in`) delivered orders per customer state and write them to gold.

    Orders are ranked by a seeded hash of their id, so the sample does not depend on the input's physical layout.
    The extract contains the orders with all their items and payments. Returns each sampled order with its
    `sample_weight`, the number of orders it represents.
    """
    market = Marketplace(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    orders = market.with_customer(
        market.delivered_orders("customer_id"), "customer_state"
    )
    ranked = with_window_measures(
        orders.select(
            "order_id",
            "customer_state",
            xxhash64(lit(seed), "order_id").alias("ticket"),
        ),
        ["customer_state"],
        ["ticket", "order_id"],
        position=running_count(),
        stratum_size=group_sum(lit(1)),
    )
    sample_size = ceil(col("stratum_size") / one_in)
    sampled = ranked.where(col("position") <= sample_size).select(
        "order_id",
        "customer_state",
        (col("stratum_size") / sample_size).alias("sample_weight"),
    )
    sampled = write_parquet(sampled, lake.gold("order_sample", "weights"))

    def write_extract(table: str) -> DataFrame:
        sampled_rows = market.join_by_order(
            table, market.distinct_rows(table), sampled, "left_semi"
        )
        return (
            write_parquet(sampled_rows, lake.gold("order_sample", table))
            .groupBy("order_id")
            .count()
        )

    _, item_counts, payment_counts = run_concurrently(
        spark, write_extract, ["shop_orders", "order_items", "order_payments"]
    )
    with_item_counts = sampled.join(
        item_counts.toDF("order_id", "item_count"), "order_id", "left"
    )
    return with_item_counts.join(
        payment_counts.toDF("order_id", "payment_count"), "order_id", "left"
    ).fillna(0)
