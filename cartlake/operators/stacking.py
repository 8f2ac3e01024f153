"""Helpers for combining multiple DataFrames so they run in a single Spark job."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows(dfs: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return one row per named DataFrame with its `row_count` (0 if empty)."""
    return union_by_name(
        df.agg(lit(name).alias(name_column), count("*").alias("row_count"))
        for name, df in dfs.items()
    )
