"""Change data capture (CDC) processing for orders.

Changes can be late or duplicated, so arrival order is ignored. An order's latest change is the one
with the greatest `changed_at`, with ties broken by `change_id`. A delete removes the order; any other
change upserts the full row.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, max_by, struct, when

from cartlake.lake import Lake
from cartlake.marketplace import Marketplace, is_delivered
from cartlake.operators.joins import lookup_join, prefilter_if_cheap
from cartlake.operators.running import lead, lag, running_sum, with_running_per_key
from cartlake.schemas import ORDER_COLUMNS
from cartlake.sources.parquet_files import write_parquet


def is_delete() -> Column:
    """Return a predicate that matches delete events."""
    return col("change_type") == "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order. Uses an aggregation, so it also works on streaming DataFrames."""
    payload = struct(*(name for name in changes.columns if name != "order_id"))
    latest = changes.groupBy("order_id").agg(
        max_by(payload, struct("changed_at", "change_id")).alias("winner")
    )
    return latest.select("order_id", "winner.*")


def get_current_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the current state of the orders after applying all changes."""
    latest_changes = get_latest_changes(changes)
    unchanged_orders = lookup_join(orders, latest_changes, "order_id", "left_anti")
    return unchanged_orders.unionByName(
        latest_changes.where(~is_delete()).select(*orders.columns)
    )


def gold_change_set(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the diff of delivered orders (added, removed or changed) that results from the pending changes.

    For a changed order, `changed_columns` lists the columns that differ. Downstream copies of gold can
    refresh just these orders.
    """
    market = Marketplace(spark, data_dir)
    changes = market.table("order_changes")
    row = struct(*ORDER_COLUMNS)
    delivered = prefilter_if_cheap(
        market.delivered_orders(*ORDER_COLUMNS), changes, "order_id"
    )
    old_rows = delivered.select("order_id", row.alias("old"))
    new_rows = get_latest_changes(changes).select(
        "order_id", when(~is_delete() & is_delivered(), row).alias("new")
    )
    old, new = col("old"), col("new")
    changed_columns = concat_ws(
        ",", *(when(~old[name].eqNullSafe(new[name]), name) for name in ORDER_COLUMNS)
    )
    change_set = (
        new_rows.join(old_rows, "order_id", "left")
        .where(~old.eqNullSafe(new))
        .select(
            "order_id",
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("difference"),
            when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
                "changed_columns"
            ),
        )
    )
    return write_parquet(change_set, Lake.at(spark, lake_root).gold("change_set"))


def order_status_history(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write each order's status history to silver as SCD Type 2 validity periods.

    A period starts at an order's first change, a status change, or a change following a delete. It ends at
    the start of the next period or at the next delete, and is current if neither exists.
    """
    market = Marketplace(spark, data_dir)
    feed_table = "order_changes"
    sort_columns = ["changed_at", "change_id"]
    changes = market.distinct_rows(
        feed_table, "order_id", *sort_columns, "change_type", "order_status"
    )
    with_order_window = partial(
        with_running_per_key, hot=market.hot_keys(feed_table), order=sort_columns
    )

    state = when(~is_delete(), struct("order_status"))
    with_previous_state = with_order_window(changes, state_before=lag(state))
    transitions = with_previous_state.where(
        ~state.eqNullSafe(col("state_before"))
    ).drop("state_before")
    start_flag = (~is_delete()).cast("int")
    periods = with_order_window(
        transitions, period_number=running_sum(start_flag), valid_to=lead("changed_at")
    )
    history = periods.where(~is_delete()).select(
        "order_id",
        col("period_number").cast("int"),
        "order_status",
        col("changed_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )
    return write_parquet(
        history, Lake.at(spark, lake_root).silver("order_status_history")
    )
