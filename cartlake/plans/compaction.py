"""The month-partitioned silver table of order items. Loads append to it and compaction merges its small files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, input_file_name, row_number

from cartlake.functions.times import format_month_partition
from cartlake.lake import Lake
from cartlake.operators.joins import lookup_join
from cartlake.sources.partitioned_table import PartitionedTable

_MONTH = "limit_month"


def items_by_month(spark: SparkSession, lake: Lake) -> PartitionedTable:
    """Return the `silver.items_by_month` table, partitioned by shipping limit month."""
    return PartitionedTable(
        spark, "silver.items_by_month", lake.silver("items_by_month"), _MONTH
    )


def append_items(items: DataFrame, lake: Lake) -> None:
    """Append order items without deduplicating. Items with no shipping limit go to the `unknown` partition."""
    items_by_month(items.sparkSession, lake).append(
        items.withColumn(_MONTH, format_month_partition(col("shipping_limit_date")))
    )


def with_file_numbers(table: PartitionedTable) -> DataFrame:
    """Read the table's view and add `file_number`, the 1-based index of each row's file within its partition."""
    df = table.spark.table(table.view).withColumn("file", input_file_name())
    file_number = (
        row_number()
        .over(Window.partitionBy(table.column).orderBy("file"))
        .alias("file_number")
    )
    return lookup_join(
        df,
        df.select(table.column, "file").distinct().select("file", file_number),
        "file",
    ).drop("file")
