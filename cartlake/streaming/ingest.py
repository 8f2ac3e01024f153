"""Streaming ingestion jobs for the bronze and silver layers."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.lake import Lake
from cartlake.marketplace import Marketplace
from cartlake.operators.joins import lookup_join
from cartlake.quality.payment_lines import (
    accepted_payments,
    judge_lines,
    rejected_lines,
)
from cartlake.schemas import DEDUP_KEYS, SCHEMAS
from cartlake.sources.bucketed_lookup import BucketedLookup
from cartlake.sources.text_files import locate_lines, number_lines
from cartlake.streaming.job import StreamJob, deduplicate_stream

_ITEM_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
)
_ENRICHMENT_COLUMNS = (
    "order_status",
    "product_category_name",
    "product_category_name_english",
    "seller_state",
)


class PaymentIngest(StreamJob):
    """Appends valid lines from incoming payment files to a bronze table and quarantines invalid ones."""

    def __init__(self, lines: DataFrame, lake: Lake) -> None:
        """`lines` is a stream of numbered lines. Use `from_files` to read the CSV files directly."""
        super().__init__(lines, lake.progress("payment_ingest"))
        validated = judge_lines(
            self.spark.createDataFrame([], SCHEMAS["payment_lines"])
        )
        self._accepted = self._serve_table(
            lake.bronze("streamed_payments"), accepted_payments(validated).schema
        )
        self._rejected = self._serve_table(
            lake.quarantine("streamed_payments"), rejected_lines(validated).schema
        )

    @classmethod
    def from_files(
        cls, spark: SparkSession, source_dir: str, lake: Lake, **options: str
    ) -> "PaymentIngest":
        """Create a job that streams CSV files from a directory. `options` are passed to Spark's file source."""
        return cls(
            locate_lines(spark.readStream.options(**options).text(source_dir)), lake
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return super().prepare(
            batch_df if "line_number" in batch_df.columns else number_lines(batch_df)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        validated = judge_lines(batch_df)
        self._accepted.write(batch_id, accepted_payments(validated))
        self._rejected.write(batch_id, rejected_lines(validated))

    def read(self) -> DataFrame:
        """Return the accepted payments with their source file and line number."""
        return self._accepted.read()

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their rejection reason."""
        return self._rejected.read()


class ItemIngest(StreamJob):
    """Deduplicates incoming order items and appends them unchanged to `silver.order_items`."""

    def __init__(
        self, items: DataFrame, lake: Lake, copies_within: str | None = None
    ) -> None:
        super().__init__(
            deduplicate_stream(items, DEDUP_KEYS["order_items"], copies_within),
            lake.progress("item_ingest"),
        )
        self._table = self._serve_table(lake.silver("order_items"), items.schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.write(batch_id, batch_df)

    def read(self) -> DataFrame:
        """Return one row per order item."""
        return self._table.read()


class ItemEnrichment(StreamJob):
    """Appends deduplicated order items to silver, enriched with order status, category and seller state.

    Large lookup tables are bucketed once, so each micro-batch reads only the buckets for its join keys.
    """

    def __init__(
        self,
        items: DataFrame,
        marketplace: Marketplace,
        lake: Lake,
        copies_within: str | None = None,
    ) -> None:
        new_items = deduplicate_stream(
            items.select(*_ITEM_COLUMNS), DEDUP_KEYS["order_items"], copies_within
        )
        super().__init__(new_items, lake.progress("item_enrichment"))
        dimensions = {
            "shop_orders": marketplace.orders("order_status"),
            "shop_products": marketplace.products("product_category_name"),
            "shop_sellers": marketplace.sellers("seller_state"),
        }
        self._lookups = [
            BucketedLookup(
                dimension,
                *DEDUP_KEYS[table],
                marketplace.path(table),
                lake.silver("lookups"),
            )
            for table, dimension in dimensions.items()
        ]
        self._translations = marketplace.translations()
        schema = ", ".join(
            [
                new_items.schema.toDDL(),
                *(f"{name} string" for name in _ENRICHMENT_COLUMNS),
            ]
        )
        self._table = self._serve_table(lake.silver("enriched_items"), schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched = batch_df
        for lookup in self._lookups:
            enriched = lookup.add_to(enriched, batch_df)
        self._table.write(
            batch_id, lookup_join(enriched, self._translations, "product_category_name")
        )

    def read(self) -> DataFrame:
        """Return one row per order item, with nulls where a lookup had no match."""
        return self._table.read()
