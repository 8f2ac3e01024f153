"""Left joins of raw tables that preserve duplicate keys and duplicate rows on either side.

Spark cannot split a hot key on the right side of a left join. It also misses skew caused by duplicate rows,
because it measures compressed bytes. Both cases are handled manually, and only where sampling detects skew:

- Hot keys are salted by row hash into as many buckets as they need, and matching rows are replicated to each bucket.
- Duplicate rows are collapsed into one row with a count, and expanded in parallel after the last join.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    some,
    sqrt,
    when,
)

from cartlake.operators.columns import drop_duplicate_columns
from cartlake.operators.skew import (
    HOT_KEY,
    LANES,
    MIN_HOT_ROWS,
    HotKeys,
    fits_broadcast,
    has_hot_duplicates,
    hot_keys,
)
from cartlake.operators.stacking import union_by_name
from cartlake.session import enable_skew_splitting, get_shuffle_partitions

_LANE = "_lane"
_MATCHED = "_matched"
_COPIES = "_copies"
_PARTNER_COPIES = "_partner_copies"
_PIECE = "_piece"
_DEALS_RIGHT = "_deals_right"
_MAY_FLOOD = "_may_flood"


@dataclass(frozen=True)
class JoinInput:
    """A table or intermediate join result, together with the `hot` values of each of its join keys."""

    rows: DataFrame
    hot: Mapping[str, HotKeys]

    @classmethod
    def of(cls, table: DataFrame, *keys: str) -> "JoinInput":
        """Detect a table's hot keys. If it has heavily duplicated rows, collapse the candidate rows into counts."""
        hot = hot_keys(table, *keys)
        # A heavily duplicated row makes all of its join keys hot.
        if not all(hot.values()):
            return cls(table, hot)
        flagged = table.withColumn(_MAY_FLOOD, lit(True))
        for hot_values in hot.values():
            all_keys_hot = col(_MAY_FLOOD) & isnotnull(LANES)
            flagged = (
                hot_values.join(flagged, "left")
                .withColumn(_MAY_FLOOD, all_keys_hot)
                .drop(LANES)
            )
        candidates, regular_rows = (
            flagged.where(col(_MAY_FLOOD) == flag).drop(_MAY_FLOOD)
            for flag in (True, False)
        )
        if not has_hot_duplicates(candidates):
            return cls(table, hot)
        collapsed = candidates.groupBy(*table.columns).agg(count("*").alias(_COPIES))
        return cls(regular_rows.withColumn(_COPIES, lit(1)).unionByName(collapsed), hot)

    def left_join(self, right: "JoinInput", on: str) -> "JoinInput":
        """Left join to `right`. Null keys never match, and the left column is kept when column names collide."""
        hot = _find_hot_join_keys(self.hot.get(on, HotKeys(on)), right.hot[on])
        right_df = right.rows.withColumnRenamed(_COPIES, _PARTNER_COPIES)
        joined = drop_duplicate_columns(_salted_join(self.rows, right_df, hot), "first")
        if right._is_folded:
            left_copies = col(_COPIES) if self._is_folded else lit(1)
            copies = left_copies * coalesce(_PARTNER_COPIES, lit(1))
            joined = joined.withColumn(_COPIES, copies).drop(_PARTNER_COPIES)
        return JoinInput(joined, {**self.hot, on: hot})

    def unfolded(self) -> DataFrame:
        """Return all rows, expanding any collapsed duplicates."""
        if not self._is_folded:
            return self.rows
        is_hot_duplicate = col(_COPIES) >= MIN_HOT_ROWS
        chunks = self.rows.where(~is_hot_duplicate).unionByName(
            _split_row_counts(self.rows.where(is_hot_duplicate))
        )
        return chunks.withColumn(_COPIES, explode(sequence(lit(1), _COPIES))).drop(
            _COPIES
        )

    @property
    def _is_folded(self) -> bool:
        return _COPIES in self.rows.columns


def left_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Return the rows of `left.join(right, on, "left")`, evenly partitioned despite skewed keys or duplicate rows."""
    if fits_broadcast(right):
        return left.join(right, on, "left")
    return JoinInput.of(left, on).left_join(JoinInput.of(right, on), on).unfolded()


def _find_hot_join_keys(left: HotKeys, right: HotKeys) -> HotKeys:
    """Return a join's hot keys and the side to salt for each. Keys hot on both sides get a bucket per shuffle partition."""
    sides = [left.lanes.withColumn(_DEALS_RIGHT, lit(False))] if left else []
    sides += [right.lanes.dropna().withColumn(_DEALS_RIGHT, lit(True))] if right else []
    if not sides:
        return left
    num_buckets = when(
        count("*") > 1, get_shuffle_partitions(sides[0].sparkSession)
    ).otherwise(F.max(LANES))
    merged = (
        union_by_name(sides)
        .groupBy(HOT_KEY)
        .agg(num_buckets.alias(LANES), some(_DEALS_RIGHT).alias(_DEALS_RIGHT))
    )
    return HotKeys(left.column, merged)


def _salted_join(left: DataFrame, right: DataFrame, hot: HotKeys) -> DataFrame:
    enable_skew_splitting(left.sparkSession)
    if not hot or fits_broadcast(right):
        return left.join(right, hot.column, "left")

    is_hot_on_right = col(_DEALS_RIGHT).eqNullSafe(True)
    salted_right = (
        _add_salt(right, hot, dealt=is_hot_on_right)
        .drop(_DEALS_RIGHT)
        .withColumn(_MATCHED, lit(True))
    )
    joined = _add_salt(left, hot, dealt=~is_hot_on_right).join(
        salted_right, [hot.column, _LANE], "left"
    )
    # A key that is hot on the right always matches in some bucket, so drop left replicas that land in an empty one.
    return joined.where(col(_MATCHED) | ~is_hot_on_right).drop(
        _LANE, _MATCHED, _DEALS_RIGHT
    )


def _add_salt(df: DataFrame, hot: HotKeys, dealt: Column) -> DataFrame:
    """Assign rows matching `dealt` to one salt bucket and replicate the rest to all. Non-hot keys have one bucket."""
    num_buckets = coalesce(LANES, lit(1))
    # Unlike a random salt, a row hash is deterministic across task retries.
    first_salt = when(
        dealt & (num_buckets > 1), pmod(F.hash("*"), num_buckets)
    ).otherwise(0)
    last_salt = when(dealt, col(_LANE)).otherwise(num_buckets - 1)
    salted = hot.join(df, "left").withColumn(_LANE, first_salt)
    return salted.withColumn(_LANE, explode(sequence(_LANE, last_salt))).drop(LANES)


def _split_row_counts(hot_duplicates: DataFrame) -> DataFrame:
    """Split each row's count n into ceil(sqrt(n)) chunks that sum to exactly n, and repartition them across all tasks."""
    num_chunks = ceil(sqrt(_COPIES))
    exploded = hot_duplicates.withColumn(
        _PIECE, explode(sequence(lit(0), num_chunks - 1))
    )
    chunks = exploded.withColumn(
        _COPIES, call_function("div", col(_COPIES) + col(_PIECE), num_chunks)
    )
    return chunks.repartition(get_shuffle_partitions(hot_duplicates.sparkSession)).drop(
        _PIECE
    )
