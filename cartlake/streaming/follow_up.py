"""Streaming jobs that check whether one event follows another within a time window.

Both jobs recompute the result for every order affected by a micro-batch, so late events can update or retract
earlier results. Event history is stored in narrow lake tables sorted by time, and each batch reads only the time
range it needs. An order's events are never collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from cartlake.functions.digests import hash_columns
from cartlake.functions.times import add_hours, to_whole_seconds
from cartlake.lake import Lake
from cartlake.marketplace import REVIEW_TEXT_COLUMNS, is_delivered
from cartlake.operators.joins import lookup_join, semi_join
from cartlake.operators.stacking import union_by_name
from cartlake.plans.changes import is_delete
from cartlake.streaming.job import StreamJob
from cartlake.workspace import pin

_SETTLED_STATUSES = ("delivered", "canceled", "unavailable", "returned")
_MATCH_SCHEMA = (
    "change_id long, order_id string, changed_at timestamp_ntz, "
    "review_id string, review_score int, review_answer_timestamp timestamp_ntz"
)
_ALERT_SCHEMA = "order_id string, shipped_at timestamp_ntz, deadline timestamp_ntz, settled_at timestamp_ntz"
# Parquet data skipping works on numeric columns but not on timestamp_ntz, so the logs also store times as seconds.
_SETTLEMENT_SCHEMA = "order_id string, settlement timestamp_ntz, second long"
_TRACKING_SCHEMA = f"{_ALERT_SCHEMA}, revision long, due_from long, due_until long"


class DeliveryReviewMatch(StreamJob):
    """Joins each delivery to reviews of the same order that were answered within `hours` after delivery."""

    def __init__(
        self, changes: DataFrame, reviews: DataFrame, lake: Lake, hours: int = 168
    ) -> None:
        deliveries = changes.where(is_delivered() & ~is_delete()).select(
            "order_id", col("changed_at").alias("at"), "change_id"
        )
        answered_reviews = reviews.dropna(
            subset=["order_id", "review_answer_timestamp"]
        ).select(
            "order_id",
            col("review_answer_timestamp").alias("at"),
            "review_id",
            "review_score",
            # Hash the content so reviews can be deduplicated without storing the comment text.
            hash_columns(*REVIEW_TEXT_COLUMNS, "review_creation_date").alias("digest"),
        )
        # Bucket events by time: a review can only match deliveries in the same or the previous period.
        events = union_by_name([deliveries, answered_reviews]).withColumn(
            "period", floor(to_whole_seconds(col("at")) / (3600 * hours))
        )
        super().__init__(events, lake.progress("delivery_review_match"))
        self._hours = hours
        self._events = self._open_table(
            lake.silver("deliveries_and_reviews"), events.schema, sorted_by="period"
        )
        self._matches = self._serve_table(
            lake.gold("delivery_reviews"), _MATCH_SCHEMA, ["change_id"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        min_period, max_period = batch_df.agg(F.min("period"), F.max("period")).first()
        if min_period is None:
            return
        self._events.write(batch_id, batch_df.distinct())
        # Parquet predicate pushdown skips stored batches outside this period range.
        events_in_range = self._events.read().where(
            col("period").between(min_period - 1, max_period + 1)
        )
        events = pin(semi_join(events_in_range, batch_df, "order_id").distinct())

        deliveries = events.where(
            isnotnull("change_id") & (col("period") <= max_period)
        ).select("change_id", "order_id", col("at").alias("changed_at"), "period")
        reviews = events.where(isnull("change_id")).select(
            "order_id",
            "review_id",
            "review_score",
            col("at").alias("review_answer_timestamp"),
            explode(array(col("period") - 1, "period")).alias("period"),
        )
        delivered_at = col("changed_at")
        matched = deliveries.join(reviews, ["order_id", "period"]).where(
            col("review_answer_timestamp").between(
                delivered_at, add_hours(delivered_at, self._hours)
            )
        )
        unmatched = deliveries.join(
            matched.select("change_id").distinct(), "change_id", "left_anti"
        )
        self._matches.write(batch_id, union_by_name([matched, unmatched]))

    def read(self) -> DataFrame:
        """Return one row per delivery and matching review, with null review columns for unmatched deliveries."""
        return self._matches.read()


class OverdueShipments(StreamJob):
    """Raises an alert for each shipped order that is not settled within `hours`.

    An order is settled once it is delivered, canceled, unavailable, returned or deleted. Deadlines use event
    time: a deadline has passed once any order has a change with a later timestamp.

    The streaming state holds four timestamps per order: its first and last shipment and settlement. Each shipment
    revision is logged with the range of all its deadlines so far. When event time passes any of those deadlines,
    a range overlap filter is therefore guaranteed to include the latest revision.
    """

    def __init__(self, changes: DataFrame, lake: Lake, hours: int = 336) -> None:
        changed_at = col("changed_at")
        status = col("order_status")
        event_conditions = {
            "shipment": status == "shipped",
            "settlement": is_delete() | status.isin(*_SETTLED_STATUSES),
        }
        events = changes.select(
            "order_id",
            changed_at,
            *(
                when(condition, changed_at).alias(event_type)
                for event_type, condition in event_conditions.items()
            ),
        )
        event_ranges = (
            events.dropna("all", subset=list(event_conditions))
            .groupBy("order_id")
            .agg(
                *(
                    F.min(event_type).alias(f"first_{event_type}")
                    for event_type in event_conditions
                ),
                *(
                    F.max(event_type).alias(f"last_{event_type}")
                    for event_type in event_conditions
                ),
            )
        )
        super().__init__(
            union_by_name([event_ranges, events.drop("shipment")]),
            lake.progress("overdue_shipments"),
        )
        self._hours = hours
        self._settlements = self._open_table(
            lake.silver("settlements"), _SETTLEMENT_SCHEMA, sorted_by="second"
        )
        self._watched = self._open_table(
            lake.silver("watched_shipments"), _TRACKING_SCHEMA, sorted_by="due_until"
        )
        self._clock = self._open_table(
            lake.silver("shipment_clock"),
            "number long, at timestamp_ntz",
            sorted_by="at",
        )
        self._alerts = self._serve_table(
            lake.gold("overdue_shipments"), _ALERT_SCHEMA, ["order_id"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        settlements = batch_df.select("order_id", "settlement").dropna().distinct()
        self._settlements.write(
            batch_id,
            settlements.withColumn("second", to_whole_seconds(col("settlement"))),
        )
        self._watched.write(
            batch_id, self._revised(batch_df.dropna(subset="first_shipment"), batch_id)
        )
        self._clock.write(
            batch_id,
            batch_df.agg(lit(batch_id).cast("long"), F.max("changed_at")).toDF(
                "number", "at"
            ),
        )

        max_event_times = (
            F.max(when(col("number") <= cutoff_id, col("at"))).cast("string")
            for cutoff_id in (batch_id - 1, batch_id)
        )
        previous_time, current_time = (
            lit(ts).cast("timestamp_ntz")
            for ts in self._clock.read().agg(*max_event_times).first()
        )
        is_newly_due = (col("due_from") <= to_whole_seconds(current_time)) & (
            col("due_until") >= to_whole_seconds(previous_time)
        )
        candidates = self._watched.read().where(
            (col("revision") == batch_id) | is_newly_due
        )
        latest = (
            candidates.groupBy("order_id")
            .agg(max_by(struct("*"), "revision").alias("row"))
            .select("row.*")
        )
        is_within_deadline = (col("deadline") >= current_time) | (
            col("settled_at") <= col("deadline")
        )
        self._alerts.write(batch_id, latest, removed=is_within_deadline)

    def read(self) -> DataFrame:
        """Return the active alerts. `settled_at` is null for orders that are not yet settled."""
        return self._alerts.read()

    def _revised(self, event_ranges: DataFrame, batch_id: int) -> DataFrame:
        """Build this batch's shipment revisions. Only orders settled before and after shipping need a log lookup."""
        shipped_at, first_settlement, last_settlement = map(
            col, ("first_shipment", "first_settlement", "last_settlement")
        )
        settled_at = when(first_settlement >= shipped_at, first_settlement)
        lookup_orders = event_ranges.where(
            (first_settlement < shipped_at) & (shipped_at <= last_settlement)
        )
        lookup_range = lookup_orders.agg(
            F.min(to_whole_seconds(shipped_at)),
            F.max(to_whole_seconds(last_settlement)),
        ).first()
        if lookup_range[0] is not None:
            settlements = self._settlements.read().where(
                col("second").between(*lookup_range)
            )
            matched = lookup_join(
                settlements,
                lookup_orders.select("order_id", shipped_at),
                "order_id",
                "inner",
            )
            later_settlements = matched.where(col("settlement") >= shipped_at).groupBy(
                "order_id"
            )
            event_ranges = event_ranges.join(
                later_settlements.agg(F.min("settlement").alias("next_settlement")),
                "order_id",
                "left",
            )
            settled_at = coalesce(settled_at, "next_settlement")
        deadline, last_deadline = (
            add_hours(ts, self._hours) for ts in (shipped_at, col("last_shipment"))
        )
        return event_ranges.select(
            "order_id",
            shipped_at.alias("shipped_at"),
            deadline.alias("deadline"),
            settled_at.alias("settled_at"),
            lit(batch_id).cast("long").alias("revision"),
            to_whole_seconds(deadline).alias("due_from"),
            to_whole_seconds(last_deadline).alias("due_until"),
        )
