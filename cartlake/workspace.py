"""Shared storage for intermediate results, so that they survive executor loss."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources.storage import Storage, join_path

_CHECKPOINT_DIR = "spark.checkpoint.dir"
_LIBRARY_ARCHIVE = "cartlake-library.zip"
_SETUP_LOCK = threading.RLock()

# Codec for ID-heavy intermediate tables: Snappy cannot compress them, while zstd halves their size.
COMPACT_CODEC = "zstd"

Store = Callable[[DataFrame], DataFrame]
"""A function that materializes a DataFrame and returns the stored result."""


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR, None)
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="cartlake-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def pin(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory, preserving its partitions."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def pin_as_table(frame: DataFrame, codec: str | None = None) -> DataFrame:
    """Like `pin`, but materialize as Parquet, so downstream plans get column pruning and accurate size statistics.

    A checkpoint inherits its plan's size estimate. This prevents a small result of large inputs from being
    broadcast, and iterative self-joins square the estimate until computing it stalls query planning.
    """
    return _materialize(frame, new_scratch_path(frame.sparkSession, "table"), codec)


@contextmanager
def scratch_tables(spark: SparkSession, codec: str | None = None) -> Iterator[Store]:
    """Yield a function like `pin_as_table` whose intermediate tables are deleted when the `with` block exits."""
    with Storage(spark).temporary_folder(get_shared_folder(spark)) as temp_dir:
        yield lambda frame: _materialize(
            frame, join_path(temp_dir, uuid.uuid4().hex), codec
        )


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, so they can import it without having it installed."""
    with _SETUP_LOCK:
        if not any(
            name.endswith(_LIBRARY_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            storage = Storage(spark)
            path = storage.qualify(
                join_path(new_scratch_path(spark, "library"), _LIBRARY_ARCHIVE)
            )
            storage.write_bytes(path, _zip_library())
            spark.sparkContext.addPyFile(path)


def _zip_library() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    if package_dir.parent.is_file():
        return package_dir.parent.read_bytes()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def _materialize(frame: DataFrame, path: str, codec: str | None) -> DataFrame:
    frame.write.parquet(path, compression=codec)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
