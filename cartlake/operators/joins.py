"""Many-to-one joins that stay parallel when the join key is skewed on the fact side.

None of them forces a whole table to be broadcast. Spark broadcasts a side that it has measured to be small, and otherwise
shuffles both sides and splits skewed partitions. For many-to-many joins, see `raw_joins`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, greatest

from cartlake.operators.skew import HotKeys, fits_broadcast
from cartlake.operators.stacking import union_by_name
from cartlake.session import enable_skew_splitting


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts`, which may have hot keys, to a `dimension` that has one row per key.

    Spark splits a skewed partition only if both sides come directly from a shuffle, and a dimension that
    was just grouped by the join key would skip that shuffle. `greatest(key, key)` leaves the values unchanged
    but hides the existing partitioning from the planner.
    """
    enable_skew_splitting(facts.sparkSession)
    keys = [on] if isinstance(on, str) else list(on)
    return facts.join(
        dimension.withColumns({key: greatest(key, key) for key in keys}), keys, how
    )


def prepartitioned_lookup_join(
    facts: DataFrame, dimension: DataFrame, hot: HotKeys, how: str = "left"
) -> DataFrame:
    """Join like `lookup_join`, without reshuffling a side that is already partitioned by the join key.

    Spark cannot split such partitions, so the fact rows of the few `hot` keys use a broadcast join.
    """
    return union_by_name(
        part.join(
            dimension if groups_fit else broadcast(hot.join(dimension, "left_semi")),
            hot.column,
            how,
        )
        for part, groups_fit in hot.parts(facts)
    )


def semi_join(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Return the rows whose key is in `keys_df`. If that is materialized and small, `df` is scanned but not shuffled."""
    return lookup_join(df, keys_df.select(on).distinct(), on, "left_semi")


def prefilter_if_cheap(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Apply `semi_join` to avoid a large shuffle if the keys can be broadcast but `df` cannot; otherwise return `df`."""
    should_prefilter = fits_broadcast(keys_df.select(on)) and not fits_broadcast(df)
    return semi_join(df, keys_df, on) if should_prefilter else df
