"""Incremental table updates that avoid a full rebuild.

Each batch of order changes is committed under its maximum `change_id`. IDs increase in arrival order, so each
table records its own high-water mark, from which an interrupted job resumes.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, percentile_approx, struct

from cartlake.functions.times import format_month_partition
from cartlake.lake import Lake
from cartlake.marketplace import (
    Marketplace,
    field,
    is_delivered,
    get_latest_translations,
)
from cartlake.operators.joins import semi_join
from cartlake.plans.changes import get_current_orders, is_delete, get_latest_changes
from cartlake.plans.silver import inputs_for_orders, order_lines, silver_inputs
from cartlake.schemas import ORDER_COLUMNS, SCHEMAS
from cartlake.sources.batch_table import BatchTable
from cartlake.sources.catalog import register_table
from cartlake.sources.documents import Collection
from cartlake.sources.parquet_files import overwrite_partitions, write_parquet
from cartlake.sources.storage import Storage
from cartlake.workspace import pin_as_table

_MONTHLY_TABLE = "delivered_by_month"
_MONTHLY_COLUMNS = ("order_id", "customer_id", "order_delivered_customer_date")
_REFRESH_SUMMARY_COLUMNS = (
    "order_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "customer_state",
    "payment_sequential",
    "payment_value",
    "order_item_id",
    "price",
    "seller_state",
    "product_category_name_english",
)


def iter_pending_batches(
    table: BatchTable, changes: DataFrame, num_batches: int
) -> Iterator[tuple[int, DataFrame]]:
    """Split changes not yet merged into `table` into `num_batches` batches, yielding each with its maximum ID.

    Batches are balanced by distinct change ID, so replays don't count. There are fewer batches only if there
    are too few IDs.
    """
    change_id = col("change_id")
    high_water_mark = table.last_batch()
    pending = (
        changes
        if high_water_mark is None
        else changes.where(change_id > high_water_mark)
    )
    max_id = pending.agg(F.max(change_id)).first()[0]
    if max_id is None:
        return
    # percentile_approx uses doubles, which lose precision on large IDs, so work with offsets from the maximum ID.
    id_offsets = pending.select(
        (change_id.cast("decimal(20)") - max_id).alias("behind")
    ).distinct()
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundary_offsets = (
        id_offsets.agg(percentile_approx("behind", quantiles)).first()[0]
        if quantiles
        else []
    )
    for upper_bound in sorted(
        {max_id, *(max_id + int(offset) for offset in boundary_offsets)}
    ):
        yield upper_bound, pending.where(change_id <= upper_bound)
        pending = pending.where(change_id > upper_bound)


class OrdersTable:
    """The orders table, exposed as `silver.orders`, which tracks the last change applied to each order.

    Deleted orders are kept as tombstones, so that a late-arriving older change cannot reinsert them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(
            spark, path, ["order_id"], view="silver.orders", where="NOT is_deleted"
        )

    def create(self, orders: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""
        cdc_defaults = {
            "last_change_id": lit(None).cast("long"),
            "last_changed_at": lit(None).cast("timestamp_ntz"),
            "is_deleted": lit(False),
        }
        self._table.create(orders.distinct().withColumns(cdc_defaults))

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert the changes in a batch that are newer than the stored version."""
        version = struct("last_changed_at", "last_change_id")
        incoming = get_latest_changes(changes).withColumns(
            {
                "last_change_id": col("change_id"),
                "last_changed_at": col("changed_at"),
                "is_deleted": is_delete(),
            }
        )
        # Any change supersedes a never-changed order, so Parquet can skip files that contain only those orders.
        previously_changed = self._table.read().where(col("last_change_id").isNotNull())
        joined = incoming.join(
            previously_changed.select("order_id", version.alias("stored")),
            "order_id",
            "left",
        )
        self._table.write(
            batch_id, joined.where(isnull("stored") | (version > col("stored")))
        )

    def catch_up(self, changes: DataFrame, batches: int) -> None:
        """Merge pending changes in batches, so that an interruption loses at most one batch of work."""
        for batch_id, batch_changes in iter_pending_batches(
            self._table, changes, batches
        ):
            self.merge(batch_id, batch_changes)

    def read(self) -> DataFrame:
        """Return the non-deleted orders with their `last_change_id`, which is null if never changed."""
        return (
            self._table.read()
            .where(~col("is_deleted"))
            .select(*ORDER_COLUMNS, "last_change_id")
        )


def orders_upsert(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the change feed into the orders table and return the orders. Handles replayed and late-arriving changes."""
    market = Marketplace(spark, data_dir)
    orders = OrdersTable(spark, Lake.at(spark, lake_root).silver("orders"))
    orders.create(market.table("shop_orders"))
    orders.catch_up(market.table("order_changes"), batches)
    return orders.read()


def merge_translations(
    spark: SparkSession, collection: Collection, path: str
) -> DataFrame:
    """Idempotently upsert one translation per category into the lookup table.

    A document replaces the existing translation only if its `_id` is greater. Returns the lookup table.
    """
    incoming = get_latest_translations(
        collection.read(spark, SCHEMAS["category_translations"])
    )
    table = BatchTable(
        spark,
        path,
        ["product_category_name"],
        incoming.schema,
        view="silver.category_translations",
    )
    existing = table.read().select(
        "product_category_name", col("source_id").alias("stored_id")
    )
    upserts = incoming.join(existing, "product_category_name", "left").where(
        isnull("stored_id") | (col("source_id") > col("stored_id"))
    )
    if not upserts.isEmpty():
        table.write((table.last_batch() or 0) + 1, upserts)
    return table.read()


def refresh_order_lines(
    silver: BatchTable, tables: Mapping[str, DataFrame], changes: DataFrame
) -> None:
    """Rebuild the stored order lines only for orders with new changes.

    `changes` must be the full feed, because a previously merged change may supersede a newly arrived one.
    """
    for batch_id, new_changes in iter_pending_batches(silver, changes, 1):
        latest = get_latest_changes(
            semi_join(changes, pin_as_table(new_changes.select("order_id")), "order_id")
        )
        silver.write(
            batch_id,
            order_lines(inputs_for_orders(tables, latest), keep_ids=True),
            removed=is_delete(),
        )


def silver_incremental_refresh(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Create silver with its ID columns if missing, refresh it from the change feed and return its main columns."""
    market = Marketplace(spark, data_dir)
    tables = silver_inputs(market)
    path = Lake.at(spark, lake_root).silver("current_order_lines")
    silver = BatchTable(spark, path, ["order_id"], view="silver.current_order_lines")
    if not silver.exists():
        silver.create(order_lines(tables, keep_ids=True))
    refresh_order_lines(silver, tables, market.table("order_changes"))
    return silver.read().select(*_REFRESH_SUMMARY_COLUMNS)


def gold_month_backfill(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    months: Sequence[str] = ("2024-10", "2024-11", "2024-12"),
) -> DataFrame:
    """Rewrite chosen purchase months of `gold.delivered_by_month` from the orders as they stand now.

    The table is first stored from the unchanged orders if it is not there yet. The files of other months
    are not touched, and a chosen month that has lost all its orders ends up empty.
    """
    market = Marketplace(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    storage = Storage(spark)
    table_name = f"gold.{_MONTHLY_TABLE}"
    location = lake.gold(_MONTHLY_TABLE)
    marker = lake.progress(_MONTHLY_TABLE)
    required_columns = (*_MONTHLY_COLUMNS, "order_status", "order_purchase_timestamp")
    orders = market.table("shop_orders").select(*required_columns).distinct()
    if not storage.exists(marker):
        write_parquet(
            _delivered_by_month(orders), location, partition_by=["purchase_month"]
        )
        storage.write_text(marker)

    current = _delivered_by_month(
        get_current_orders(orders, market.table("order_changes"))
    )
    overwrite_partitions(current, location, "purchase_month", months)
    return register_table(
        spark, table_name, location, current.schema, ["purchase_month"]
    ).select(*current.columns)


def _delivered_by_month(orders: DataFrame) -> DataFrame:
    month = format_month_partition(field("purchased_at"))
    return orders.where(is_delivered()).select(
        month.alias("purchase_month"), *_MONTHLY_COLUMNS
    )
