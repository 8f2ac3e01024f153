"""Gold-layer serving views and the exported table of delivered order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, zeroifnull

from cartlake.functions.money import to_cents
from cartlake.lake import Lake
from cartlake.marketplace import Marketplace, is_delivered
from cartlake.plans.silver import ORDER_LINES, order_lines, silver_inputs
from cartlake.schemas import DELIVERED
from cartlake.sources.catalog import export_table, publish_view, restore_stored_views
from cartlake.sources.parquet_files import is_complete, write_parquet
from cartlake.sources.releases import RELEASES_FOLDER, VersionedTable
from cartlake.sources.storage import Storage

# Dashboards depend on these names.
ALL_LINES_VIEW = "gold.final"
DELIVERED_VIEW = "gold.final_delivered_orders"
SERVING_TABLE = "gold.finaltable"
SERVING_FOLDER = "finalServing"


def publish_serving_views(spark: SparkSession, silver_path: str) -> None:
    """Publish one view of all silver rows and one of delivered rows only. Both read the files directly."""
    publish_view(spark, ALL_LINES_VIEW, silver_path)
    publish_view(
        spark, DELIVERED_VIEW, silver_path, where=f"order_status = '{DELIVERED}'"
    )


def count_serving_views(spark: SparkSession) -> DataFrame:
    """Return one row of counts for reconciling the serving views. The two delivered counts must match."""
    counts = spark.table(ALL_LINES_VIEW).agg(
        count("*").alias("final_rows"),
        count_if(is_delivered()).alias("final_rows_delivered"),
    )
    return counts.withColumn(
        "delivered_view_rows", spark.table(DELIVERED_VIEW).agg(count("*")).scalar()
    )


def gold_table(
    spark: SparkSession, lake: Lake, folder: str = SERVING_FOLDER
) -> VersionedTable:
    """Return the versioned gold table for `folder`, defaulting to the serving table."""
    return VersionedTable(
        spark,
        SERVING_TABLE if folder == SERVING_FOLDER else f"gold.{folder}",
        lake.gold(),
        folder,
    )


def export_serving_table(
    spark: SparkSession, lake: Lake, *, replace: bool = False
) -> DataFrame:
    """Export the delivered view as the external serving table.

    With `replace`, publish it as a new release. Otherwise, the table's folder must not be in use.
    """
    if replace:
        return gold_table(spark, lake).publish(spark.table(DELIVERED_VIEW))
    gold_table(spark, lake).refuse_if_occupied()
    return export_table(
        spark.table(DELIVERED_VIEW), SERVING_TABLE, lake.gold(SERVING_FOLDER)
    )


def release_silver(
    silver: DataFrame, lake: Lake, *, replace: bool = False
) -> DataFrame:
    """Publish the delivered rows of a stored silver dataset after reconciling their count and amounts against it.

    Unless `replace` is set, raises FileExistsError before writing if the table is already published.
    On failure the previous release stays live. After a success, `VersionedTable.roll_back` restores it.
    """
    table = gold_table(silver.sparkSession, lake)
    delivered = silver.where(is_delivered())
    if not replace:
        table.refuse_if_occupied()

    def validate_totals(written_df: DataFrame) -> None:
        actual, expected = (
            compute_line_totals(written_df)
            .union(compute_line_totals(delivered))
            .collect()
        )
        if actual != expected:
            raise RuntimeError(
                f"the release holds {actual}, but silver holds {expected}"
            )

    return table.publish(delivered, validate_totals)


def compute_line_totals(lines: DataFrame) -> DataFrame:
    """Aggregate order lines into one row of `row_count`, `goods_cents` and `paid_cents`, without deduplicating."""
    return lines.agg(
        count("*").alias("row_count"),
        zeroifnull(F.sum(to_cents("price"))).alias("goods_cents"),
        zeroifnull(F.sum(to_cents("payment_value"))).alias("paid_cents"),
    )


def publish_gold_table(df: DataFrame, lake: Lake, name: str) -> DataFrame:
    """Publish `df` as the external table `gold.<name>`. The previous version stays live until this succeeds."""
    return gold_table(df.sparkSession, lake, name).publish(df)


def restore_catalog(spark: SparkSession, lake: Lake) -> None:
    """Re-register the lake's views and fully written tables in the session catalog."""
    storage = Storage(spark)
    if is_complete(spark, lake.silver(ORDER_LINES)):
        publish_serving_views(spark, lake.silver(ORDER_LINES))
    for folder in {
        *storage.names(lake.gold()),
        *storage.names(lake.gold(RELEASES_FOLDER)),
    }:
        if (table := gold_table(spark, lake, folder)).location():
            table.restore()
    for folder in storage.names(lake.quarantine(RELEASES_FOLDER)):
        if (
            table := VersionedTable(
                spark, f"quarantine.{folder}", lake.quarantine(), folder
            )
        ).location():
            table.restore()
    restore_stored_views(spark, lake.root)


def silver_serving_views(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write silver, publish the two serving views over it and return their row counts."""
    _publish_silver_views(Marketplace(spark, data_dir), Lake.at(spark, lake_root))
    return count_serving_views(spark)


def silver_to_gold(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write silver, export its delivered rows as the serving table and return that table.

    Fails before modifying silver if the lake already has a serving table.
    """
    lake = Lake.at(spark, lake_root)
    gold_table(spark, lake).refuse_if_occupied()
    _publish_silver_views(Marketplace(spark, data_dir), lake)
    return export_serving_table(spark, lake)


def _publish_silver_views(market: Marketplace, lake: Lake) -> None:
    write_parquet(order_lines(silver_inputs(market)), lake.silver(ORDER_LINES))
    publish_serving_views(market.spark, lake.silver(ORDER_LINES))
