"""Helpers for path-based Parquet datasets."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cartlake.sources.storage import Storage, join_path
from cartlake.workspace import pin

# Sentinel number for a table's initial batch, lower than any other batch number.
FIRST_BATCH = 1 - 2**63


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a DataFrame as Snappy Parquet and read it back. Overwrites the entire dataset by default."""
    # Rebalancing avoids small files while still spreading large partitions across many tasks.
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.options(partitionOverwriteMode="static").parquet(
        path, mode, list(partition_by), "snappy"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_atomically(
    df: DataFrame, path: str, *, partition_by: Sequence[str] = (), subfolder: str = ""
) -> None:
    """Write a DataFrame to a new directory, or a `subfolder` of it, via a staging directory and an atomic rename."""
    storage = Storage(df.sparkSession)
    with storage.temporary_folder(path.rpartition("/")[0]) as staging_dir:
        write_parquet(
            df, join_path(staging_dir, "rows", subfolder), partition_by=partition_by
        )
        storage.rename(join_path(staging_dir, "rows"), path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains Spark's `_SUCCESS` marker."""
    return Storage(spark).exists(join_path(path, "_SUCCESS"))


def get_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the dataset's top-level partition column as a list, which is empty if it is unpartitioned."""
    return list(
        {
            folder.rpartition("/")[2].partition("=")[0]
            for folder in Storage(spark).find(path, "*=*")
        }
    )


def batch_folder(path: str, batch_id: int) -> str:
    """Return the path of a batch's `batch=N` directory."""
    return join_path(path, f"batch={batch_id}")


def list_batch_numbers(spark: SparkSession, path: str) -> list[int]:
    """Return the batch numbers under `path` in ascending order."""
    return sorted(
        int(name.removeprefix("batch="))
        for name in Storage(spark).names(path)
        if name.startswith("batch=")
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .limit(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
    )


def overwrite_partitions(
    df: DataFrame, path: str, column: str, values: Sequence[str]
) -> None:
    """Overwrite the given partitions with the matching rows of `df`, leaving all other partitions untouched."""
    if not all(re.fullmatch(r"[\w-]+", value, re.ASCII) for value in values):
        raise ValueError(f"partition values must be plain names, not {values!r}")
    output_df = pin(df.where(col(column).isin(list(values))).hint("rebalance", column))
    output_df.write.options(partitionOverwriteMode="dynamic").parquet(
        path, "overwrite", column, "snappy"
    )
    # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
    written_values = {
        row[column] for row in output_df.select(column).distinct().collect()
    }
    for value in set(values) - written_values:
        write_parquet(
            output_df.drop(column).limit(0), join_path(path, f"{column}={value}")
        )
