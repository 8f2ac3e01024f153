"""Helpers for measuring a job's I/O."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from cartlake.session import settings


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes Spark's built-in readers read from local files while `action` runs."""
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    bytes_before = statistics.getLong("bytesRead")
    # Disable vectored reads because Hadoop does not count them.
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        action()
    return statistics.getLong("bytesRead") - bytes_before


def measure_stored_bytes(*directories: str | Path) -> int:
    """Return the total size in bytes of all files under the given directories."""
    return sum(path.stat().st_size for path in get_file_mtimes(*directories))


def get_file_mtimes(*directories: str | Path) -> dict[Path, int]:
    """Map each file under the given directories to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for directory in directories
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
