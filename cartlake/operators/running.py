"""Window functions for groups of any size.

A Spark window sends each group to one task, so one large customer, or a global ranking, stalls
the job. Here the rows are first range-partitioned by their sort order into evenly sized slices. Each
slice is windowed independently, and then corrected with a one-row summary of the group's other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    min_by,
    named_struct,
    spark_partition_id,
    struct,
    zeroifnull,
)

from cartlake.operators.skew import HotKeys
from cartlake.operators.stacking import union_by_name
from cartlake.workspace import pin

_SLICE = "_slice"
_PART = "_part"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function, decomposed into steps so that it can be computed across slice boundaries."""

    within: Callable[[WindowSpec], Column]
    """Computes the local value within one slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice into the summary that other slices need, given the rows' sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes the correction for one slice from the summaries of the others."""
    combine: Callable[[Column, Column], Column]
    """Combines the local value with the correction, which may be null, into the final result."""

    def alone(self, window: WindowSpec) -> Column:
        """Evaluate the measure over a window that holds whole groups, so no correction is needed."""
        return self.combine(self.within(window), lit(None))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum up to and including each row; nulls count as 0."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_cumulative_window(window)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_preceding_window(window)),
        combine=lambda local, correction: zeroifnull(local) + zeroifnull(correction),
    )


def running_count() -> WindowMeasure:
    """Return a measure for the one-based row number within each group, as a 64-bit integer."""
    return running_sum(lit(1))


def running_max(value: Column | str) -> WindowMeasure:
    """Return a measure for the maximum up to and including each row."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(_cumulative_window(window)),
        summary=lambda sort_key: F.max(value),
        across=lambda summary, window: F.max(summary).over(_preceding_window(window)),
        combine=greatest,
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over each row's whole group."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_unbounded_window(window)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_unbounded_window(window)),
        combine=lambda local, group_total: coalesce(group_total, local),
    )


def lag(value: Column | str) -> WindowMeasure:
    """Return a measure for the previous row's value, which is null in a group's first row."""
    return _offset_measure(value, F.lag, max_by)


def lead(value: Column | str) -> WindowMeasure:
    """Return a measure for the next row's value, which is null in a group's last row."""
    return _offset_measure(value, F.lead, min_by)


def _offset_measure(
    value: Column | str,
    offset_fn: Callable[..., Column],
    boundary_agg: Callable[..., Column],
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish a null in the adjacent row from having no adjacent row in the slice.
    wrapped = named_struct(lit("value"), value)
    return WindowMeasure(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, correction: coalesce(local, correction)["value"],
    )


def with_window_measures(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    groups_fit: bool = False,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed within each `by` group in ascending `order`.

    `order` should be unique within a group, because tied rows stay in the same slice. With no `by`
    columns the whole DataFrame is one group. Null is treated like any other group key. Set `groups_fit`
    to use a plain window when every group is known to fit in one task.
    """
    if groups_fit:
        window = Window.partitionBy(*by).orderBy(*order)
        return frame.withColumns(
            {name: measure.alone(window) for name, measure in measures.items()}
        )
    sliced = pin(
        frame.repartitionByRange(*by, *order).withColumn(_SLICE, spark_partition_id())
    )
    num_slices = max(sliced.rdd.getNumPartitions(), 1)
    corrections = _compute_slice_corrections(
        _filter_boundary_groups(sliced, by, num_slices), by, order, measures
    )
    # Spark does not know that each partition is one slice. Partitioning by slice ID keeps the window's shuffle
    # one-to-one and balanced, whereas hash partitioning would send several slices to the same task.
    partitioned = sliced.repartitionById(num_slices, _SLICE)
    # There are at most two corrections per slice, which bounds the broadcast size.
    return _apply_slice_corrections(
        partitioned, broadcast(corrections), by, order, measures
    )


def with_running_per_key(
    frame: DataFrame, hot: HotKeys, order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Apply `with_window_measures` grouped by `hot.column`. Only hot groups are sliced; the rest use a plain window."""
    parts = hot.parts(frame)
    return union_by_name(
        with_window_measures(part, [hot.column], order, groups_fit=fit, **measures)
        for part, fit in parts
    )


def with_sliced_window_measures(
    frame: DataFrame,
    by: Sequence[str],
    slice_column: str,
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add measures like `with_window_measures`, for rows already in slices of bounded size, such as file splits."""
    sliced = pin(frame.withColumnRenamed(slice_column, _SLICE))
    return _apply_slice_corrections(
        sliced,
        _compute_slice_corrections(sliced, by, order, measures),
        by,
        order,
        measures,
    )


def _filter_boundary_groups(
    sliced: DataFrame, by: Sequence[str], num_slices: int
) -> DataFrame:
    """Return the rows of each slice's first and last group, the only groups that can span multiple slices."""
    if num_slices == 1:
        return sliced.where(lit(False))
    if not by:
        return sliced
    group_key = struct(*by)
    bounds = sliced.groupBy(_SLICE).agg(
        F.min(group_key).alias("_first"), F.max(group_key).alias("_last")
    )
    return sliced.join(broadcast(bounds), _SLICE).where(
        (group_key == col("_first")) | (group_key == col("_last"))
    )


def _compute_slice_corrections(
    sliced: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    summaries = sliced.groupBy(_SLICE, *by).agg(
        *(
            measure.summary(struct(*order)).alias(name)
            for name, measure in measures.items()
        )
    )
    cross_slice_window = Window.partitionBy(*by).orderBy(_SLICE)
    return summaries.select(
        struct(_SLICE, *by).alias(_PART),
        *(
            measure.across(col(name), cross_slice_window).alias(f"_others_{name}")
            for name, measure in measures.items()
        ),
    )


def _apply_slice_corrections(
    sliced: DataFrame,
    corrections: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    # The slice ID goes last: Spark sorts fastest on the leading column, and the ID is constant within a task.
    slice_window = Window.partitionBy(*by, _SLICE).orderBy(*order)
    windowed = sliced.select(
        "*",
        struct(_SLICE, *by).alias(_PART),
        *(
            measure.within(slice_window).alias(name)
            for name, measure in measures.items()
        ),
    )
    return windowed.join(corrections, _PART, "left").select(
        *(column for column in sliced.columns if column != _SLICE),
        *(
            measure.combine(col(name), col(f"_others_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )
