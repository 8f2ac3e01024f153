"""Operators on DataFrame columns."""

from collections import Counter
from collections.abc import Iterable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from cartlake.functions.times import format_time, parse_time


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to `c0`, `c1`, ... so that those with duplicate names or special characters can be referenced."""
    return df.toDF(*(f"c{position}" for position in range(len(df.columns))))


def find_duplicate_names(names: Iterable[str]) -> set[str]:
    """Return the duplicate names, lowercased because Spark column names are case-insensitive."""
    return {name for name, count in Counter(map(str.lower, names)).items() if count > 1}


def drop_duplicate_columns(
    df: DataFrame, keep: Literal["none", "first"] = "none"
) -> DataFrame:
    """Drop columns with duplicate names, which Parquet rejects, so that a join result can be written.

    By default all occurrences are dropped; `keep="first"` keeps the leftmost one.
    """
    if keep not in ("none", "first"):
        raise ValueError(f"keep must be 'none' or 'first', not {keep!r}")
    names = [name.lower() for name in df.columns]
    duplicates = find_duplicate_names(names)
    if not duplicates:
        return df
    return rename_by_position(df).select(
        *(
            col(f"c{position}").alias(df.columns[position])
            for position, name in enumerate(names)
            if name not in duplicates
            or (keep == "first" and names.index(name) == position)
        )
    )


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and block predicate pushdown for downstream filters that use them.

    Spark pushes a filter below a projection by inlining the expressions it references, and then evaluates
    every copy. It cannot push such filters through a generator, so these columns are computed once per row.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def parse_times(
    df: DataFrame, columns: Iterable[str], *, strict: bool = False
) -> DataFrame:
    """Parse the given string columns as timestamps, replacing the original columns."""
    return df.withColumns({name: parse_time(name, strict=strict) for name in columns})


def normalize_times(
    df: DataFrame, columns: Iterable[str], *, strict: bool = False
) -> DataFrame:
    """Reformat timestamp strings as `yyyy-MM-dd HH:mm:ss`, replacing the original columns."""
    return df.withColumns(
        {name: format_time(parse_time(name, strict=strict)) for name in columns}
    )
