"""Base class and shared helpers for streaming jobs.

No job drops late data. State is stored on disk, in RocksDB or in lake tables, and grows with the number of
keys unless the job is configured with a deduplication window.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartlake.schemas import SCHEMAS
from cartlake.session import enable_skew_splitting, settings
from cartlake.sources.batch_table import BatchTable
from cartlake.sources.storage import Storage
from cartlake.workspace import COMPACT_CODEC, new_scratch_path

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this metric would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession, source_dir: str, table: str, **options: str
) -> DataFrame:
    """Stream Parquet files recursively from a directory, using the table's declared schema.

    `options` are passed to Spark's file source, e.g. `maxBytesPerTrigger` to limit the micro-batch size.
    """
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(recursiveFileLookup=True, **options)
        .parquet(source_dir)
    )


def deduplicate_stream(
    stream: DataFrame, key_columns: Sequence[str], dedup_window: str | None = None
) -> DataFrame:
    """Deduplicate a stream on `key_columns`, emitting each row in the micro-batch where its key first appears.

    Streaming `dropDuplicates` shuffles every duplicate to the task that owns the key. An aggregation combines
    duplicates before the shuffle instead, and a key is new if only one batch timestamp has been seen for it.

    If duplicates only arrive within a known interval, such as `7 days`, pass it as `dedup_window` to evict
    older keys and bound the state size.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    if dedup_window:
        watermarked = timestamped.withWatermark("_batch_time", dedup_window)
        return watermarked.dropDuplicatesWithinWatermark(list(key_columns)).drop(
            "_batch_time"
        )
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    first_values = (
        first(name).alias(name) for name in stream.columns if name not in key_columns
    )
    return (
        timestamped.groupBy(*key_columns)
        .agg(is_new, *first_values)
        .where("_is_new")
        .select(stream.columns)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that write each micro-batch to the lake exactly once across restarts.

    Spark replays an uncommitted batch with the same batch ID and the same rows, so `store` only needs to
    be idempotent.
    """

    def __init__(self, stream: DataFrame, checkpoint_path: str) -> None:
        self.spark = stream.sparkSession
        self._rows = stream
        self._checkpoint = checkpoint_path
        self._current_batch = new_scratch_path(self.spark, "batch")

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch so its stateful operators run once, in full, however often `store` reads it.

        Reading it back outside the streaming session provides size statistics and enables adaptive query execution.
        """
        batch_df.write.mode("overwrite").parquet(
            self._current_batch, compression=COMPACT_CODEC
        )
        return self.spark.read.schema(batch_df.schema).parquet(self._current_batch)

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the target tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest committed batch."""

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query in the background, with `every` as the processing-time trigger interval."""
        return self._start(processingTime=every)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _open_table(
        self,
        path: str,
        schema: StructType | str,
        key_columns: Sequence[str] = (),
        **options: str,
    ) -> BatchTable:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        table = BatchTable(self.spark, path, key_columns, schema, **options)
        # Without the checkpoint, batch IDs would restart at 0 and the table would skip new batches as replays.
        if table.last_batch() is not None and not Storage(self.spark).exists(
            self._checkpoint
        ):
            raise FileNotFoundError(
                f"{path} holds streamed batches, but their checkpoint {self._checkpoint} is gone"
            )
        return table

    def _serve_table(
        self,
        path: str,
        schema: StructType | str,
        key_columns: Sequence[str] = (),
        initial_df: DataFrame | None = None,
    ) -> BatchTable:
        """Open the lake table at `<layer>/<name>` and publish it as `<layer>.<name>` before the first batch runs."""
        table = self._open_table(
            path, schema, key_columns, view=".".join(path.split("/")[-2:])
        )
        table.create(initial_df)
        return table

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        enable_skew_splitting(self.spark)
        missing_settings = {
            key: value
            for key, value in _ROCKSDB_STATE_SETTINGS.items()
            if self.spark.conf.get(key, None) is None
        }
        with settings(self.spark, missing_settings):
            writer = self._rows.writeStream.outputMode("update").foreachBatch(
                self._receive
            )
            return writer.trigger(**trigger).start(checkpointLocation=self._checkpoint)

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(self.prepare(batch_df), batch_id)
