"""Streaming jobs that maintain gold tables from the order change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartlake.functions.times import truncate_to_hour
from cartlake.lake import Lake
from cartlake.marketplace import is_delivered
from cartlake.operators.columns import normalize_times
from cartlake.operators.joins import semi_join
from cartlake.plans.changes import is_delete, get_latest_changes
from cartlake.plans.silver import with_delivery_time
from cartlake.schemas import DEDUP_KEYS
from cartlake.streaming.job import StreamJob, deduplicate_stream

_SERVING_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_delivered_customer_date",
)
_SERVING_COLUMNS = (
    "order_id",
    "customer_id",
    *_SERVING_TIMESTAMP_COLUMNS,
    "time_taken_to_deliver",
)
_HOUR_AND_STATUS = ("window_start", "order_status")


class DeliveredOrders(StreamJob):
    """Maintains the delivered orders table by applying upserts and deletes from the change feed.

    The streaming state holds each order's latest change, so an out-of-order change cannot restore a removed
    order. Micro-batches neither read nor rewrite the existing table.
    """

    def __init__(self, changes: DataFrame, orders: DataFrame, lake: Lake) -> None:
        """Seed the table with the delivered rows in `orders`, unless it already exists."""
        should_remove = (is_delete() | ~is_delivered().eqNullSafe(True)).alias("leaves")
        projected = _to_serving_format(changes).select(
            "changed_at", "change_id", should_remove, *_SERVING_COLUMNS
        )
        super().__init__(
            get_latest_changes(projected), lake.progress("delivered_orders")
        )
        initial_df = (
            _to_serving_format(orders.where(is_delivered()))
            .select(*_SERVING_COLUMNS)
            .distinct()
        )
        self._table = self._serve_table(
            lake.gold("delivered_orders"), initial_df.schema, ["order_id"], initial_df
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Skip materialization, since the batch is only read once."""
        return batch_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.last_batch() == batch_id:
            # The table already has this replayed batch, but it must still be evaluated to update the state store.
            batch_df.write.save(format="noop", mode="overwrite")
        self._table.write(batch_id, batch_df, removed=col("leaves"))

    def read(self) -> DataFrame:
        """Return one row per currently delivered order, with its timestamps and delivery time in days."""
        return self._table.read()


class HourlyStatusCounts(StreamJob):
    """Counts order changes by event-time hour and status, updating earlier hours when late data arrives."""

    def __init__(
        self, changes: DataFrame, lake: Lake, copies_within: str | None = None
    ) -> None:
        projected = changes.select(
            "change_id", "change_type", "changed_at", "order_status"
        )
        counts = deduplicate_stream(
            projected, DEDUP_KEYS["order_changes"], copies_within
        ).select(
            truncate_to_hour(col("changed_at")).alias("window_start"),
            "order_status",
            lit(1).cast("long").alias("change_count"),
            (col("change_type") == "insert").cast("long").alias("insert_count"),
            col("changed_at").alias("last_changed_at"),
        )
        super().__init__(counts, lake.progress("hourly_status_counts"))
        self._table = self._serve_table(
            lake.gold("hourly_status_counts"), counts.schema, _HOUR_AND_STATUS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_counts = semi_join(self._table.read(), batch_df, "window_start")
        totals = (
            batch_df.unionByName(existing_counts)
            .groupBy(*_HOUR_AND_STATUS)
            .agg(
                F.sum("change_count").alias("change_count"),
                F.sum("insert_count").alias("insert_count"),
                F.max("last_changed_at").alias("last_changed_at"),
            )
        )
        self._table.write(batch_id, totals)

    def read(self) -> DataFrame:
        """Return one row per hour and status."""
        return self._table.read()


def _to_serving_format(orders: DataFrame) -> DataFrame:
    return normalize_times(with_delivery_time(orders), _SERVING_TIMESTAMP_COLUMNS)
