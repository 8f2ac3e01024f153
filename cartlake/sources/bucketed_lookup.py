"""Lookup tables that are bucketed once, so that joins with small batches are cheap."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col

from cartlake.operators.joins import lookup_join, prepartitioned_lookup_join
from cartlake.operators.skew import estimate_size_bytes, fits_broadcast, hot_keys
from cartlake.sources.catalog import to_sql_literal
from cartlake.sources.parquet_files import is_complete
from cartlake.sources.storage import Storage, join_path

_BUCKET_BYTES = 32 << 20
_MIN_BUCKETS, _MAX_BUCKETS = 32, 65_536


class BucketedLookup:
    """A `dimension` with one row per `key`, materialized under `cache_dir` as a table bucketed and sorted by that key.

    The table name includes a fingerprint of the dimension's input files at `source_path`, so later jobs reuse it
    until those files change. A dimension small enough to broadcast is not materialized.
    """

    def __init__(
        self, dimension: DataFrame, key: str, source_path: str, cache_dir: str
    ) -> None:
        self._rows = dimension
        self.key = key
        self._buckets = 0
        if not fits_broadcast(dimension):
            self._prepare(source_path, cache_dir)

    def add_to(self, df: DataFrame, batch: DataFrame) -> DataFrame:
        """Left-join the dimension to `df`, whose join keys come from the materialized `batch`.

        A large batch is shuffled to match the bucketing, unless there are too few buckets for adequate parallelism.
        """
        if not self._buckets or fits_broadcast(batch):
            return lookup_join(df, self.rows_for(batch), self.key)
        if estimate_size_bytes(batch) > 4 * _BUCKET_BYTES * self._buckets:
            return lookup_join(df, self._rows, self.key)
        if batch.agg(approx_count_distinct(self.key)).first()[0] < self._buckets:
            return lookup_join(df, self.rows_for(batch), self.key)
        return prepartitioned_lookup_join(
            df, self._rows, hot_keys(batch, self.key)[self.key]
        )

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """Return the dimension rows matching a materialized batch, or the whole dimension if it is not bucketed.

        Small key sets use bucket pruning. Larger ones use a semi join, which never shuffles the full dimension.
        """
        if not self._buckets:
            return self._rows
        keys = batch.select(self.key).dropna().distinct()
        key_values = [row[0] for row in keys.take(self._buckets)]
        if len(key_values) < self._buckets:
            return self._rows.where(col(self.key).isin(key_values))
        return self._rows.join(keys, self.key, "left_semi")

    def _prepare(self, source_path: str, cache_dir: str) -> None:
        spark, key = self._rows.sparkSession, self.key
        storage = Storage(spark)
        schema_ddl = self._rows.schema.toNullable().toDDL()
        version = (
            storage.qualify(cache_dir),
            schema_ddl,
            storage.modified(source_path),
            sorted(self._rows.inputFiles()),
        )
        table_name = f"{key}_{hashlib.sha256(repr(version).encode()).hexdigest()[:16]}"
        location = storage.qualify(join_path(cache_dir, table_name))
        self._buckets = min(
            max(storage.size(source_path) // _BUCKET_BYTES, _MIN_BUCKETS), _MAX_BUCKETS
        )
        spark.sql("CREATE SCHEMA IF NOT EXISTS lookups")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS lookups.{table_name} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self._buckets} BUCKETS LOCATION {to_sql_literal(location)}"
        )
        if not is_complete(spark, location):
            self._rows.repartition(self._buckets, key).write.insertInto(
                f"lookups.{table_name}", overwrite=True
            )
        self._rows = spark.table(f"lookups.{table_name}")
