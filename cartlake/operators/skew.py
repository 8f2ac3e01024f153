"""Sample-based skew detection for hot keys and heavily duplicated rows.

The results only select between equivalent query plans, so sampling error affects performance but not correctness.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    when,
)

from cartlake.session import get_conf_bytes, get_shuffle_partitions

# Groups smaller than this fit in a single task, regardless of their share of the data.
MIN_HOT_ROWS = 5_000

HOT_KEY, LANES = "_hot_key", "_lanes"

_SAMPLED_SHARE = 0.01
_COLUMN, _COUNT = "_column", "_count"


@dataclass(frozen=True)
class HotKeys:
    """Values of `column` frequent enough to fill a shuffle partition on their own. Falsy if there are none."""

    column: str
    lanes: DataFrame | None = None
    """One row per `HOT_KEY` (including null), with the number of buckets to spread its rows over in `LANES`.

    The row count is bounded by the number of shuffle partitions, so this DataFrame is safe to broadcast.
    """

    def __bool__(self) -> bool:
        return self.lanes is not None

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Broadcast join the hot keys to `df` to avoid shuffling it."""
        return df.join(
            broadcast(self.lanes), col(self.column).eqNullSafe(col(HOT_KEY)), how
        ).drop(HOT_KEY)

    def parts(self, df: DataFrame) -> Iterator[tuple[DataFrame, bool]]:
        """Yield the non-skewed rows, then any hot-key rows, each with a flag for whether its groups fit in a task."""
        yield self.join(df, "left_anti") if self else df, True
        if self:
            yield self.join(df, "left_semi"), False


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for stored tables."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def hot_keys(df: DataFrame, *columns: str) -> dict[str, HotKeys]:
    """Detect each column's hot keys in one pass. A broadcastable DataFrame fits in one task, so it has none."""
    keys_by_column = {column: HotKeys(column) for column in columns}
    if fits_broadcast(df):
        return keys_by_column

    def build_entry(column: str) -> Column:
        """Build a struct with this column's value in its own typed field and the other value fields null."""
        fields = (when(lit(name == column), col(name)).alias(name) for name in columns)
        return struct(lit(column).alias(_COLUMN), *fields)

    entries = _sample(df.select(*columns)).select(
        inline(array(*map(build_entry, columns)))
    )
    heavy_hitters = _find_heavy_hitters(entries, entries_per_row=len(columns))
    arrow_table = heavy_hitters.toArrow()
    for column in set(arrow_table[_COLUMN].to_pylist()):
        column_keys = df.sparkSession.createDataFrame(
            arrow_table, heavy_hitters.schema
        ).where(col(_COLUMN) == column)
        keys_by_column[column] = HotKeys(
            column, column_keys.select(col(column).alias(HOT_KEY), LANES)
        )
    return keys_by_column


def split_off_hot_groups(df: DataFrame, key: str) -> Iterator[tuple[DataFrame, bool]]:
    """Split a stored table with `HotKeys.parts`, repartitioning the non-skewed rows by `key`."""
    for subset, groups_fit in hot_keys(df, key)[key].parts(df):
        yield subset.repartition(key) if groups_fit else subset, groups_fit


def has_hot_duplicates(df: DataFrame) -> bool:
    """Return whether any row has enough duplicates to fill a shuffle partition."""
    return not _find_heavy_hitters(_sample(df)).isEmpty()


def _sample(df: DataFrame) -> DataFrame:
    return df.sample(_SAMPLED_SHARE, seed=0)


def _find_heavy_hitters(entries: DataFrame, entries_per_row: int = 1) -> DataFrame:
    """Find sampled entries that would fill an average partition, and assign one bucket per half partition."""
    num_partitions = get_shuffle_partitions(entries.sparkSession)
    counts = entries.groupBy(*entries.columns).agg(count("*").alias(_COUNT))
    rows_per_partition = (
        counts.agg(F.sum(_COUNT)).scalar() / entries_per_row / num_partitions
    )
    skew_ratios = counts.withColumn(LANES, col(_COUNT) / rows_per_partition)
    heavy_hitters = skew_ratios.where(
        (col(LANES) >= 1) & (col(_COUNT) >= MIN_HOT_ROWS * _SAMPLED_SHARE)
    )
    return heavy_hitters.withColumn(
        LANES, least(ceil(2 * col(LANES)), lit(num_partitions))
    )
