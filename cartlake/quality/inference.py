"""Schema inference for CSV tables that have no declared schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_or, col, get, lit, nvl2, posexplode, when

from cartlake.functions.times import parse_exact_time
from cartlake.operators.columns import rename_by_position
from cartlake.operators.stacking import union_by_name

# Bit flags for the format of a single value, aggregated per column with bitwise OR.
_INTEGER = 1
_OVER_64_BITS = 2
_ZERO_PADDED = 4
_DOUBLE = 8
_TIME = 16
_OTHER = 32

_SPARK_TYPES = {
    "integer": "bigint",
    "double": "double",
    "timestamp": "timestamp_ntz",
    "string": "string",
}


def infer_column_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Infer each column's narrowest type (integer, double, timestamp or string) for tables read as strings.

    All values are scanned, so a single nonconforming value changes the type. `loses_leading_zeros` flags
    integer columns, such as zip prefixes, that must be declared as strings.
    """
    column_formats = union_by_name(
        _rank_column_formats(df).withColumn("table_name", lit(table))
        for table, df in tables.items()
    )
    return column_formats.select(
        "table_name",
        "column_name",
        (col("index") + 1).alias("column_position"),
        _inferred_type().alias("inferred_type"),
        _is_integer_with_min_rank(_ZERO_PADDED).alias("loses_leading_zeros"),
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns to their inferred types. Integers that are zero-padded or overflow bigint stay strings."""
    safe_type = when(_is_integer_with_min_rank(_OVER_64_BITS), "string").otherwise(
        _inferred_type()
    )
    inferred = sorted(
        _rank_column_formats(df).select("index", "column_name", safe_type).collect()
    )
    columns = (
        col(f"c{index}").cast(_SPARK_TYPES[type_name]).alias(name)
        for index, name, type_name in inferred
    )
    return rename_by_position(df).select(*columns)


def _inferred_type() -> Column:
    format_mask = col("looks")
    return (
        when(format_mask < _DOUBLE, "integer")
        .when(format_mask < _TIME, "double")
        .when(format_mask == _TIME, "timestamp")
        .otherwise("string")
    )


def _is_integer_with_min_rank(min_rank: int) -> Column:
    """Check whether a column contains only integers, at least one with a format flag of `min_rank` or higher."""
    return (_inferred_type() == "integer") & (col("looks") >= min_rank)


def _rank_column_formats(df: DataFrame) -> DataFrame:
    renamed = rename_by_position(df)
    format_masks = renamed.agg(
        array(*(bit_or(_format_rank(col(name))) for name in renamed.columns)).alias(
            "all"
        )
    )
    per_column = format_masks.select(posexplode("all").alias("index", "looks"))
    return per_column.withColumn("column_name", get(lit(df.columns), "index"))


def _format_rank(text: Column) -> Column:
    return (
        when(text.rlike(r"\A0\d+\z"), _ZERO_PADDED)
        .when(
            text.rlike(r"\A-?\d+\z"),
            nvl2(text.try_cast("long"), lit(_INTEGER), lit(_OVER_64_BITS)),
        )
        .when(text.rlike(r"\A-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?\z"), _DOUBLE)
        .when(parse_exact_time(text).isNotNull(), _TIME)
        .when(text != "", _OTHER)
    )
