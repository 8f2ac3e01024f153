"""Column profiling for the bronze tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import FractionalType, NumericType, StringType, StructField

from cartlake.marketplace import Marketplace
from cartlake.operators.stacking import union_by_name
from cartlake.schemas import BRONZE_TABLES


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with exact counts, maximum string length and numeric min and max.

    Each table is scanned once. Values are partially aggregated before the shuffle, so frequent values do
    not cause skew.
    """
    metadata_structs, unpivoted = [], []
    for table, df in tables.items():
        indexed_fields = list(enumerate(df.schema, start=len(metadata_structs)))
        metadata_structs += [
            _column_metadata_struct(index, table, field)
            for index, field in indexed_fields
        ]
        unpivoted.append(
            df.select(
                inline(
                    array(
                        *(
                            _value_struct(index, field)
                            for index, field in indexed_fields
                        )
                    )
                )
            )
        )
    values = union_by_name(unpivoted)

    is_null = isnull("text") & isnull("number")
    column_stats = (
        values.groupBy("column_number", "text", "number")
        .count()
        .groupBy("column_number")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.sum(when(trim("text") == "", col("count"))).alias("blank_count"),
            F.max(length("text")).alias("max_length"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )
    # Join from the full column list so that the columns of empty tables are still reported.
    all_columns = values.sparkSession.tvf.inline(array(*metadata_structs))
    return all_columns.join(column_stats, "column_number", "left").select(
        "table_name",
        "column_name",
        *(
            zeroifnull(count_col).alias(count_col)
            for count_col in ("row_count", "null_count", "distinct_count")
        ),
        when(col("is_text"), zeroifnull("blank_count")).alias("blank_count"),
        when(col("is_text"), col("max_length")).alias("max_length"),
        "min_number",
        "max_number",
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the eight raw bronze tables, including duplicate rows."""
    market = Marketplace(spark, data_dir)
    return profile_columns({name: market.table(name) for name in BRONZE_TABLES})


def _value_struct(column_number: int, field: StructField) -> Column:
    """Wrap any value in a common struct. Fractional types get null `text`, as 0.0 and -0.0 differ as strings."""
    value, null_value = col(field.name), lit(None)
    return struct(
        lit(column_number).alias("column_number"),
        (null_value if isinstance(field.dataType, FractionalType) else value)
        .cast("string")
        .alias("text"),
        (value if isinstance(field.dataType, NumericType) else null_value)
        .cast("double")
        .alias("number"),
    )


def _column_metadata_struct(
    column_number: int, table: str, field: StructField
) -> Column:
    return struct(
        lit(column_number).alias("column_number"),
        lit(table).alias("table_name"),
        lit(field.name).alias("column_name"),
        lit(isinstance(field.dataType, StringType)).alias("is_text"),
    )
