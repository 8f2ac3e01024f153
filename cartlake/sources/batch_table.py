"""A Parquet table that is updated in atomic batches and remains readable during writes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cartlake.session import enable_skew_splitting
from cartlake.sources.catalog import parquet_sql_source, publish_stored_view
from cartlake.sources.parquet_files import (
    FIRST_BATCH,
    batch_folder,
    list_batch_numbers,
    empty_frame,
    write_atomically,
)
from cartlake.sources.storage import Storage, join_path

_SNAPSHOTS, _REMOVED = "_snapshots", "_removed"
_MIN_BATCHES_TO_COMPACT = 16
# Every read lists and opens all uncompacted batches, so cap their number even when they are tiny.
_MAX_LIVE_BATCHES = 1024


class BatchTable:
    """A table with one `batch=N` directory per batch, so that write cost is proportional to batch size.

    Each batch is committed by an atomic rename, so partial writes are never visible. A batch whose number is not
    greater than the last committed one is skipped as a replay. Concurrent writers are not supported.

    Without a `key` the table is append-only and its directory is a plain Parquet dataset. With one, a batch is an
    upsert that replaces all earlier rows for its keys, and batches are periodically compacted into a snapshot.
    Tables with `sorted_by` are also compacted, which lets range queries on that column skip most files.

    If `view` is set, the table is published under that name, filtered by the SQL predicate `where`. The view lists
    the batch directories on every query, so each batch is visible in any session as soon as it is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | None = None,
        *,
        sorted_by: str | None = None,
        view: str | None = None,
        where: str = "true",
    ) -> None:
        """Open a table. `schema` is only required to read or publish it before the first write."""
        self.spark, self.path = spark, path
        self._key = list(key)
        self._schema = schema
        self._sorted_by = sorted_by
        self._view = view
        self._where = where
        self._storage = Storage(spark)
        self._snapshots = join_path(path, _SNAPSHOTS)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._storage.exists(batch_folder(self.path, FIRST_BATCH))

    def last_batch(self) -> int | None:
        """Return the latest committed batch number, or None if there is none beyond the initial batch."""
        snapshot_id, batch_ids = self._live()
        return max({snapshot_id, *batch_ids} - {None, FIRST_BATCH}, default=None)

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table with optional initial data if it does not exist. Publish its view in either case."""
        if df is not None:
            self._schema = df.schema
        if not self.exists():
            if df is not None and self._key and self._live()[0] is None:
                write_atomically(df, batch_folder(self._snapshots, FIRST_BATCH))
            # The initial batch provides the schema to readers, even when it is empty.
            self._commit(
                FIRST_BATCH,
                empty_frame(self.spark, self.schema) if df is None or self._key else df,
            )
        self._serve()

    def write(
        self, batch_id: int, df: DataFrame, removed: Column | None = None
    ) -> None:
        """Commit a batch. Rows where `removed` is true are tombstones that delete earlier rows for their key."""
        last_batch_id = self.last_batch()
        if last_batch_id is not None and batch_id <= last_batch_id:
            return
        if not self.exists():
            self._schema = self._schema or df.schema
            self.create()
        self._commit(batch_id, df, removed)
        if self._compaction_pays():
            self.compact()

    def read(self) -> DataFrame:
        """Read the table as of the latest batch."""
        snapshot_id, batch_ids = self._live()
        stored = empty_frame(self.spark, self.schema)
        if snapshot_id is not None:
            stored = self.spark.read.schema(self.schema).parquet(
                batch_folder(self._snapshots, snapshot_id)
            )
        if not batch_ids:
            return stored
        batch_schema = (
            StructType(list(self.schema)).add(_REMOVED, "boolean").add("batch", "long")
        )
        reader = self.spark.read.schema(batch_schema).option("basePath", self.path)
        recent = reader.parquet(
            *(batch_folder(self.path, batch_id) for batch_id in batch_ids)
        )
        enable_skew_splitting(self.spark)
        return self.spark.sql(
            self._select("{recent}", "{stored}"), recent=recent, stored=stored
        )

    def compact(self) -> None:
        """Compact the batches into a new snapshot. Old directories are retained for in-flight readers."""
        if batch_ids := self._live()[1]:
            df = (
                self.read().orderBy(self._sorted_by) if self._sorted_by else self.read()
            )
            write_atomically(df, batch_folder(self._snapshots, batch_ids[-1]))
            self._serve()

    def retired_paths(self) -> list[str]:
        """Return the directories that compaction has made obsolete and that are eligible for cleanup."""
        _, live_batch_ids = self._live()
        batches = set(list_batch_numbers(self.spark, self.path)) - {
            FIRST_BATCH,
            *live_batch_ids,
        }
        snapshots = list_batch_numbers(self.spark, self._snapshots)[:-1]
        return [
            *(batch_folder(self.path, n) for n in batches),
            *(batch_folder(self._snapshots, n) for n in snapshots),
        ]

    @property
    def schema(self) -> StructType:
        """The table schema, inferred from the initial batch if not provided."""
        if self._schema is None:
            if not self.exists():
                raise FileNotFoundError(f"nothing has been committed to {self.path}")
            self._schema = (
                self.spark.read.parquet(batch_folder(self.path, FIRST_BATCH))
                .drop(_REMOVED)
                .schema
            )
        return self._schema

    def _select(self, recent: str, stored: str | None) -> str:
        """Build the merge-on-read SQL: each key's rows come from its latest batch, if any. Key joins are null-safe."""
        columns = ", ".join(f"r.`{name}`" for name in self.schema.names)
        batch_sql = f"SELECT {columns} FROM {recent} r"
        snapshot_sql = f"SELECT {columns} FROM {stored} r"
        if self._key:
            latest_sql = f"(SELECT {', '.join(self._key)}, max(batch) AS batch FROM {recent} GROUP BY ALL) latest"
            key_match = " AND ".join(
                f"r.{name} <=> latest.{name}" for name in self._key
            )
            batch_sql += f" SEMI JOIN {latest_sql} ON {key_match} AND r.batch <=> latest.batch WHERE NOT {_REMOVED}"
            snapshot_sql += f" ANTI JOIN {latest_sql} ON {key_match}"
        return f"{snapshot_sql} UNION ALL {batch_sql}" if stored else batch_sql

    def _serve(self) -> None:
        if self._view:
            snapshot_id = self._live()[0]
            recent = parquet_sql_source()
            stored = None
            if snapshot_id is not None:
                recent = f"(SELECT * FROM {recent} WHERE batch > {snapshot_id})"
                stored = parquet_sql_source(batch_folder(_SNAPSHOTS, snapshot_id))
            query = (
                f"SELECT * FROM ({self._select(recent, stored)}) WHERE {self._where}"
            )
            publish_stored_view(self.spark, self._view, self.path, query)

    def _commit(
        self, batch_id: int, df: DataFrame, removed: Column | None = None
    ) -> None:
        tombstone_cols = (
            [lit(removed).eqNullSafe(True).alias(_REMOVED)] if self._key else []
        )
        write_atomically(
            df.select(*self.schema.names, *tombstone_cols),
            batch_folder(self.path, batch_id),
        )

    def _live(self) -> tuple[int | None, list[int]]:
        """Return the latest snapshot number (or None) and the numbers of the batches committed after it."""
        snapshot_id = max(list_batch_numbers(self.spark, self._snapshots), default=None)
        return snapshot_id, [
            n
            for n in list_batch_numbers(self.spark, self.path)
            if snapshot_id is None or n > snapshot_id
        ]

    def _compaction_pays(self) -> bool:
        """Return whether to compact. Waiting for batches to reach half the snapshot size limits write amplification."""
        if not self._key and not self._sorted_by:
            return False
        snapshot_id, batch_ids = self._live()
        batch_paths = [
            batch_folder(self.path, batch_id)
            for batch_id in batch_ids
            if batch_id != FIRST_BATCH
        ]
        if len(batch_paths) >= _MAX_LIVE_BATCHES:
            return True
        if len(batch_paths) % _MIN_BATCHES_TO_COMPACT:
            return False
        snapshot_bytes = (
            0
            if snapshot_id is None
            else self._storage.size(batch_folder(self._snapshots, snapshot_id))
        )
        return 2 * sum(map(self._storage.size, batch_paths)) >= snapshot_bytes
