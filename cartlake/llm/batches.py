"""Run vectorized Python functions over a DataFrame in Arrow batches sized by bytes, regardless of text length."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.workspace import ship_library

# Processing a batch uses tens of times its size in memory, and is fastest when that working set fits in CPU cache.
BATCH_BYTES = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Sequence]
"""Mapping of column names to equal-length lists, NumPy arrays or Arrow arrays."""


def map_batches(
    frame: DataFrame, compute: Callable[..., Columns], schema: str
) -> DataFrame:
    """Apply `compute` to each batch, passing one Arrow array per column of `frame`, in column order."""
    arrow_schema = _prepare(frame.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compute_batch(batch, compute, arrow_schema)

    return frame.mapInArrow(process_partition, schema)


def map_rows(
    frame: DataFrame,
    compute: Callable[[Iterator[dict]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each partition's rows through `compute`. Intended for per-file processing."""
    arrow_schema = _prepare(frame.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in compute(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffer_size += sum(
                len(value) if isinstance(value, str | bytes) else 8 for value in row
            )
            if buffer_size >= BATCH_BYTES:
                yield _to_record_batch(
                    rows_to_columns(buffer, *arrow_schema.names), arrow_schema
                )
                buffer, buffer_size = [], 0
        yield _to_record_batch(
            rows_to_columns(buffer, *arrow_schema.names), arrow_schema
        )

    return frame.mapInArrow(process_partition, schema)


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `compute` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare(frame.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(compute(group), arrow_schema)])

    return frame.groupBy(*keys).applyInArrow(process_group, schema)


def computed_struct(
    spark: SparkSession, compute: Callable[..., Columns], schema: str, *inputs: Column
) -> Column:
    """Build a struct column from `compute`, which takes one Arrow array per input and returns one row per input row."""
    arrow_schema = _prepare(spark, schema)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), [str(index) for index in range(len(arrays))]
        )
        return pa.concat_arrays(
            [
                chunk.to_struct_array()
                for chunk in _compute_batch(batch, compute, arrow_schema)
            ]
        )

    # Mark the UDF nondeterministic, or Spark may re-evaluate it for every reference to its result.
    return arrow_udf(process_batch, schema).asNondeterministic()(*inputs)


def with_batch_columns(
    frame: DataFrame, compute: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add the fields of a `computed_struct` as columns, replacing existing columns of the same name."""
    struct_array = array(computed_struct(frame.sparkSession, compute, schema, *inputs))
    passthrough_columns = frame.drop(*StructType.fromDDL(schema).names).columns
    return frame.select(*map(named, passthrough_columns), inline(struct_array))


def named(column: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`{}`".format(column.replace("`", "``")))


def sanitize_text(column: str = "text") -> Column:
    """Make a text column safe for Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def rows_to_columns(rows: Sequence[Sequence], *names: str) -> Columns:
    """Transpose a possibly empty sequence of rows into named columns."""
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}


def _prepare(spark: SparkSession, schema: str) -> pa.Schema:
    """Ship the library to executors, set the batch size unless already configured, and return the Arrow schema."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )


def _compute_batch(
    batch: pa.RecordBatch, compute: Callable[..., Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    if batch.nbytes > 2 * BATCH_BYTES and len(batch) > 1:
        for half in (batch[: len(batch) // 2], batch[len(batch) // 2 :]):
            yield from _compute_batch(half, compute, schema)
    else:
        yield _to_record_batch(compute(*batch.columns), schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )
