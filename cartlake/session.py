"""SparkSession setup, and helpers for reading and temporarily overriding its configuration."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_FORCE_SKEW_SPLIT = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_MAX_CONCURRENT_JOBS = 8

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    _FORCE_SKEW_SPLIT: "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("cartlake").config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_splitting(spark: SparkSession) -> None:
    """Force AQE skew join optimization, even when it introduces an extra shuffle.

    By default Spark leaves a hot key in one task whenever a join feeds an aggregation on the same key,
    as it does in most jobs here. An explicitly configured value is not overridden.
    """
    if spark.conf.get(_FORCE_SKEW_SPLIT, None) is None:
        spark.conf.set(_FORCE_SKEW_SPLIT, "true")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Read a size setting such as `10m` or `134217728b` as a number of bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions in a thread pool, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
