"""Typed marketplace tables and the cleaned views that most jobs read from."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, struct

from cartlake.functions.digests import hash_columns
from cartlake.functions.money import to_cents
from cartlake.functions.times import days_between, truncate_to_month, parse_time
from cartlake.operators.joins import lookup_join
from cartlake.operators.skew import HotKeys, fits_broadcast, hot_keys
from cartlake.schemas import DEDUP_KEYS, DELIVERED, ORDER_COLUMNS, SCHEMAS
from cartlake.sources.storage import join_path

REVIEW_TEXT_COLUMNS = ("review_comment_title", "review_comment_message")

# Derived columns that can be selected by name, like stored columns.
_ORDER_FIELDS: dict[str, Callable[[], Column]] = {
    "purchased_at": lambda: parse_time("order_purchase_timestamp"),
    "delivered_at": lambda: parse_time("order_delivered_customer_date"),
    "promised_date": lambda: parse_time("order_estimated_delivery_date").cast("date"),
    "purchase_date": lambda: field("purchased_at").cast("date"),
    "purchase_month": lambda: truncate_to_month(field("purchased_at")),
    "delivery_date": lambda: field("delivered_at").cast("date"),
    "delivery_days": lambda: days_between(field("delivered_at"), field("purchased_at")),
    "delay_days": lambda: days_between(field("delivered_at"), field("promised_date")),
}
_ITEM_FIELDS: dict[str, Callable[[], Column]] = {
    "price_cents": lambda: to_cents("price"),
    "freight_cents": lambda: to_cents("freight_value"),
}


def field(name: str) -> Column:
    """Resolve a name to a stored column or a derived order or item column."""
    derive = _ORDER_FIELDS.get(name) or _ITEM_FIELDS.get(name)
    return derive().alias(name) if derive else col(name)


def is_delivered() -> Column:
    """Check that the status is exactly `delivered`. Different casing, extra spaces and null do not match."""
    return col("order_status") == DELIVERED


def get_latest_translations(documents: DataFrame) -> DataFrame:
    """Return the latest non-null translation for each category, with its document `_id` as `source_id`."""
    valid_documents = documents.dropna(
        subset=["product_category_name", "product_category_name_english"]
    )
    return valid_documents.groupBy("product_category_name").agg(
        max_by("product_category_name_english", "_id").alias(
            "product_category_name_english"
        ),
        F.max("_id").alias("source_id"),
    )


class Marketplace:
    """Reader for a directory with one `<table>.parquet` per table, as written by `plans.bronze.load_typed_tables`.

    The sources contain accidental duplicates. `table` returns rows as stored; every other view deduplicates
    them before any join, so that a heavily duplicated row cannot overload one task. Views take the names of
    the fields to select in addition to their key, so that no other columns are read or shuffled.

    Most jobs then join or group by order. If `order_id` has no hot keys, one shuffle on it serves both that step
    and deduplication. Otherwise, deduplication uses a separate shuffle that distributes the hot keys across tasks.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._hot_keys: dict[tuple[str, str], HotKeys] = {}

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return join_path(self.data_dir, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table as stored, including duplicates."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def hot_keys(self, name: str, column: str = "order_id") -> HotKeys:
        """Return the non-null values of a column that would overload a task. Cached per table and column."""
        if (name, column) not in self._hot_keys:
            self._hot_keys[name, column] = hot_keys(
                self.table(name).where(isnotnull(column)), column
            )[column]
        return self._hot_keys[name, column]

    def spreads_by_order(self, name: str) -> bool:
        """Check whether a table is too large to broadcast and has no hot `order_id` keys."""
        return not fits_broadcast(self.table(name)) and not self.hot_keys(name)

    def distinct_rows(self, name: str, *columns: Column | str) -> DataFrame:
        """Return distinct rows with a non-null `order_id`. If given, the selected `columns` must include it."""
        return self._ready_to_merge(name, columns).distinct()

    def counted_rows(self, name: str, *columns: str) -> DataFrame:
        """Return `distinct_rows` with each row's occurrence count in `copies`."""
        df = self._ready_to_merge(name, columns)
        return df.groupBy(*df.columns).agg(count("*").alias("copies"))

    def join_by_order(
        self, name: str, df: DataFrame, per_order: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `df`, derived from the table `name`, to a DataFrame with one row per order."""
        if self.spreads_by_order(name):
            return df.join(per_order, "order_id", how)
        return lookup_join(df, per_order, "order_id", how)

    def orders(self, *fields: str, where: Column | None = None) -> DataFrame:
        """Return one row per order."""
        return self._once("shop_orders", fields, where)

    def delivered_orders(self, *fields: str) -> DataFrame:
        """Return one row per delivered order."""
        return self.orders(*fields, where=is_delivered())

    def items(self, *fields: str) -> DataFrame:
        """Return one row per unit ordered, including items with no matching order."""
        return self.distinct_rows(
            "order_items", *DEDUP_KEYS["order_items"], *map(field, fields)
        )

    def customers(self, *fields: str) -> DataFrame:
        """Return one row per customer."""
        return self._once("shop_customers", fields)

    def products(self, *fields: str) -> DataFrame:
        """Return one row per product."""
        return self._once("shop_products", fields)

    def sellers(self, *fields: str) -> DataFrame:
        """Return one row per seller."""
        return self._once("shop_sellers", fields)

    def changes(self, *fields: str) -> DataFrame:
        """Return one row per order change."""
        return self._once("order_changes", fields)

    def ordered_items(self, *fields: str, where: Column | None = None) -> DataFrame:
        """Inner join items to the orders matching `where`, returning one row per item with fields from both."""
        order_fields = [
            name for name in fields if name in ORDER_COLUMNS or name in _ORDER_FIELDS
        ]
        item_fields = [name for name in fields if name not in order_fields]
        return self.join_by_order(
            "order_items",
            self.items(*item_fields),
            self.orders(*order_fields, where=where),
        )

    def sold_items(self, *fields: str) -> DataFrame:
        """Return one row per item of a delivered order."""
        return self.ordered_items(*fields, where=is_delivered())

    def payments(self) -> DataFrame:
        """Return payments with a non-null `order_id`. The table has no key, so only exact duplicates are dropped."""
        return self.distinct_rows("order_payments")

    def paid_per_order(self) -> DataFrame:
        """Return `payment_count` and `paid_cents` for each order that has payments."""
        return (
            self.payments()
            .groupBy("order_id")
            .agg(
                count("*").alias("payment_count"),
                F.sum(to_cents("payment_value")).alias("paid_cents"),
            )
        )

    def reviews(self) -> DataFrame:
        """Return distinct reviews with a score from 1 to 5, including their comments."""
        return self._scored_reviews().distinct()

    def review_scores(self) -> DataFrame:
        """Return the score and answer timestamp of `reviews` with a non-null `order_id`, deduplicated by row hash."""
        output_columns = ("order_id", "review_score", "review_answer_timestamp")
        row_hash = hash_columns(*SCHEMAS["order_reviews"].names).alias("content")
        return (
            self.distinct_rows("order_reviews", *output_columns, row_hash)
            .where(_has_valid_score())
            .select(*output_columns)
        )

    def latest_review_scores(self) -> DataFrame:
        """Return each order's latest `review_score`. Null answer times count as oldest; ties take the higher score."""
        latest_score = F.max(struct("review_answer_timestamp", "review_score"))[
            "review_score"
        ]
        return (
            self._scored_reviews()
            .groupBy("order_id")
            .agg(latest_score.alias("review_score"))
        )

    def translations(self) -> DataFrame:
        """Return the English name of each translated category."""
        return get_latest_translations(self.table("category_translations")).drop(
            "source_id"
        )

    def with_customer(self, df: DataFrame, *fields: str) -> DataFrame:
        """Add customer fields to each row, null if there is no match."""
        return lookup_join(df, self.customers(*fields), "customer_id")

    def with_product(self, df: DataFrame, *fields: str) -> DataFrame:
        """Add product fields to each row, null if there is no match."""
        return lookup_join(df, self.products(*fields), "product_id")

    def with_seller(self, df: DataFrame, *fields: str) -> DataFrame:
        """Add seller fields to each row, null if there is no match."""
        return lookup_join(df, self.sellers(*fields), "seller_id")

    def _of_orders(self, name: str) -> DataFrame:
        return self.table(name).where(isnotnull("order_id"))

    def _ready_to_merge(
        self, name: str, columns: tuple[Column | str, ...]
    ) -> DataFrame:
        df = self._of_orders(name).select(*columns or ["*"])
        return df.repartition("order_id") if self.spreads_by_order(name) else df

    def _scored_reviews(self) -> DataFrame:
        return self.table("order_reviews").where(_has_valid_score())

    def _once(
        self, name: str, fields: tuple[str, ...], where: Column | None = None
    ) -> DataFrame:
        df = self.table(name) if where is None else self.table(name).where(where)
        [key] = DEDUP_KEYS[name]
        # Deduplicating on the key alone lets a later join on that key reuse the partitioning.
        return df.select(
            key, *(field(field_name) for field_name in fields if field_name != key)
        ).dropDuplicates([key])


def _has_valid_score() -> Column:
    return col("review_score").between(1, 5)
