"""Erase PII from every lake layer for customers whose retention period has expired.

A customer has expired if all their orders have a valid purchase date before the cutoff. Customer-only rows are
deleted. Their orders and reviews are retained, including all amounts, with the PII columns set to null.
"""

import json
import logging
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    every,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from cartlake.lake import Lake
from cartlake.marketplace import field
from cartlake.operators.joins import lookup_join, semi_join
from cartlake.operators.sieve import KeySieve
from cartlake.operators.stacking import union_by_name
from cartlake.plans import gold
from cartlake.plans.bronze import Bronze
from cartlake.plans.silver import ORDER_LINES
from cartlake.session import run_concurrently
from cartlake.sources.csv_files import read_csv, read_header, write_csv
from cartlake.sources.parquet_files import get_partition_columns, write_parquet
from cartlake.sources.releases import RELEASES_FOLDER
from cartlake.sources.storage import Storage, is_hidden, join_path
from cartlake.workspace import COMPACT_CODEC, Store, scratch_tables

log = logging.getLogger(__name__)

PII_PREFIXES = ("customer_", "review_comment_")

_EXPIRED = "_expired"
_PLAN = "plan.json"
_RECEIPTS = "erasure_receipts"
_OPEN = "open"
_EMPTIED, _SUCCESS = "emptied", "_SUCCESS"
_RECEIPT_SCHEMA = "dataset string, rows_deleted long, rows_changed long"
# Dataset locations in the lake, including superseded bronze copies, previous releases, snapshots and staged files.
_CSV_GLOBS = (
    "bronze/*.csv",
    "bronze/{_superseded,_incoming}/*/*.csv",
    "progress/erasure/*/*.csv",
)
_PARQUET_GLOBS = tuple(
    f"{{bronze,silver,gold,quarantine,progress}}/{'*/' * depth}" for depth in (1, 2, 3)
)


def get_pii_columns(columns: list[str]) -> list[str]:
    """Return the columns that contain customer attributes or customer-written text."""
    return [name for name in columns if name.lower().startswith(PII_PREFIXES)]


def erase_expired_customers(
    spark: SparkSession, lake: Lake, bronze: Bronze, cutoff: str = "2023-07-01"
) -> DataFrame:
    """Erase customers with no purchase on or after `cutoff`, unless any purchase time is missing or unparseable.

    Only CSV and Parquet datasets that contain their PII, including previous versions, are rewritten, in place and in
    their original format. Published gold tables first switch to a redacted release, so they stay readable. An
    interrupted run can be restarted, because the bronze orders used to identify the customers are erased last.

    Returns an audit receipt of `rows_deleted` and `rows_changed` per `dataset`, which is also saved under
    `progress/erasure_receipts`. Files left by aborted writes cannot be rewritten and are logged for cleanup.
    Streaming checkpoint state is not erased. No other job may write to the lake concurrently.
    """
    storage = Storage(spark)
    for plan_path in filter(
        storage.size, storage.find(lake.progress("erasure"), f"*/{_PLAN}")
    ):
        _RewritePlan(**json.loads(storage.read_text(plan_path))).finish(
            spark, lake, plan_path.rpartition("/")[0]
        )
    if "customer_id" not in spark.read.parquet(lake.silver(ORDER_LINES)).columns:
        raise ValueError(
            "silver has no ids, so its buyers cannot be told apart; load the lake with its ids"
        )
    orders = _Dataset(storage.qualify(bronze.path("shop_orders")), is_csv=True)
    with scratch_tables(spark, COMPACT_CODEC) as store:
        eraser = _Eraser(spark, lake, *_find_expired_keys(spark, bronze, cutoff, store))
        other_datasets = [
            dataset for dataset in _discover_datasets(spark, lake) if dataset != orders
        ]
        for folder in {gold.SERVING_FOLDER, *storage.names(lake.gold(RELEASES_FOLDER))}:
            eraser.release_erased(folder)
        run_concurrently(spark, eraser.rewrite, other_datasets)
        eraser.rewrite(orders)
    gold.restore_catalog(spark, lake)

    for pattern in _PARQUET_GLOBS:
        for temp_path in storage.find(lake.root, f"{pattern}_temporary"):
            log.warning(
                "%s was left by a killed write and may hold personal data; remove it",
                temp_path,
            )
    if not storage.exists(lake.progress(_RECEIPTS, _OPEN)):
        return spark.createDataFrame([], _RECEIPT_SCHEMA)
    receipt_path = lake.progress(_RECEIPTS, f"{cutoff}-{uuid.uuid4().hex}")
    storage.rename(lake.progress(_RECEIPTS, _OPEN), receipt_path)
    return spark.read.json(receipt_path, _RECEIPT_SCHEMA)


def personal_data_inventory(
    spark: SparkSession, lake: Lake, bronze: Bronze
) -> DataFrame:
    """Return the row, non-null and distinct counts for each PII column in bronze, silver and gold."""
    tables = ("shop_orders", "shop_customers", "order_reviews")
    datasets = dict(
        zip(
            tables,
            run_concurrently(
                spark, lambda table: read_csv(spark, bronze.path(table)), tables
            ),
        )
    )
    datasets |= {
        "silver": spark.read.parquet(lake.silver(ORDER_LINES)),
        "gold": spark.table(gold.SERVING_TABLE),
    }

    def profile_pii(dataset: str, df: DataFrame) -> DataFrame:
        columns = get_pii_columns(df.columns)
        counts = (
            df.select(columns)
            .unpivot([], columns, "column_name", "value")
            .groupBy("column_name", "value")
            .count()
        )
        # Report every PII column even if the dataset is empty.
        placeholders = spark.range(0, 1, numPartitions=1).select(
            explode(lit(columns)).alias("column_name")
        )
        return (
            union_by_name([counts, placeholders])
            .groupBy(lit(dataset).alias("dataset"), "column_name")
            .agg(
                zeroifnull(F.sum("count")).alias("row_count"),
                zeroifnull(F.sum(when(isnotnull("value"), col("count")))).alias(
                    "filled_count"
                ),
                count("value").alias("distinct_count"),
            )
        )

    return union_by_name(profile_pii(dataset, df) for dataset, df in datasets.items())


@dataclass(frozen=True)
class _Dataset:
    """A CSV or Parquet dataset. CSV columns are read as strings, so rewrites preserve other values' formatting."""

    path: str
    is_csv: bool

    def columns(self, spark: SparkSession) -> list[str]:
        return (
            read_header(spark, self.path).names
            if self.is_csv
            else self.read(spark).columns
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            read_csv(spark, self.path)
            if self.is_csv
            else spark.read.parquet(self.path, mergeSchema=True)
        )


@dataclass(frozen=True)
class _RewritePlan(_Dataset):
    """A plan to replace a dataset with staged files. While the plan is in staging, the dataset may be incomplete."""

    partition_by: list[str]
    rows_deleted: int
    rows_changed: int

    def stage(self, df: DataFrame, staging_dir: str) -> None:
        """Stage `df` in the dataset's format, so that committing only requires moving files."""
        self._write(df, self._files(staging_dir))
        write_parquet(df.limit(0), join_path(staging_dir, "rows"))
        Storage(df.sparkSession).write_text(
            join_path(staging_dir, _PLAN), json.dumps(asdict(self))
        )

    def finish(self, spark: SparkSession, lake: Lake, staging_dir: str) -> None:
        storage = Storage(spark)
        src_dir = self._files(staging_dir)
        if not storage.exists(join_path(staging_dir, _EMPTIED)):
            self._write(spark.read.parquet(join_path(staging_dir, "rows")), self.path)
            # Mark the dataset as incomplete and prevent a restart from deleting the files already moved into it.
            storage.rename(
                join_path(self.path, _SUCCESS), join_path(staging_dir, _EMPTIED)
            )
        pending = [
            name
            for name in storage.names(src_dir)
            if "=" in name or not is_hidden(name)
        ]
        run_concurrently(
            spark,
            lambda name: storage.rename(
                join_path(src_dir, name), join_path(self.path, name)
            ),
            pending,
        )
        storage.write_text(join_path(self.path, _SUCCESS))
        spark.catalog.refreshByPath(self.path)
        relative_path = self.path.removeprefix(
            join_path(storage.qualify(lake.root), "")
        )
        entry = {
            "dataset": relative_path,
            "rows_deleted": self.rows_deleted,
            "rows_changed": self.rows_changed,
        }
        storage.write_text(
            lake.progress(_RECEIPTS, _OPEN, f"{staging_dir.rpartition('-')[2]}.json"),
            json.dumps(entry),
        )
        storage.write_text(join_path(staging_dir, _PLAN))

    def _files(self, staging_dir: str) -> str:
        return join_path(staging_dir, "files.csv" if self.is_csv else "files")

    def _write(self, df: DataFrame, path: str) -> None:
        if self.is_csv:
            write_csv(df, path)
        else:
            write_parquet(df, path, partition_by=self.partition_by)


@dataclass(frozen=True)
class _Eraser:
    """Erases PII from datasets using the materialized `keys` of expired customers and their orders and reviews."""

    spark: SparkSession
    lake: Lake
    keys: dict[str, DataFrame]
    sieves: dict[str, KeySieve]

    def release_erased(self, folder: str) -> None:
        table = gold.gold_table(self.spark, self.lake, folder)
        if table.location() and (
            result := self._erased(_Dataset(table.location(), is_csv=False))
        ):
            table.publish(result[0])

    def rewrite(self, dataset: _Dataset) -> None:
        if not (result := self._erased(dataset)):
            return
        storage, (redacted_df, *counts) = Storage(self.spark), result
        plan = _RewritePlan(
            dataset.path,
            dataset.is_csv,
            get_partition_columns(self.spark, dataset.path),
            *counts,
        )
        with storage.temporary_folder(
            self.lake.progress("erasure"), keep_after_failure=True
        ) as staging_dir:
            plan.stage(redacted_df, staging_dir)
            plan.finish(self.spark, self.lake, staging_dir)

    def _erased(self, dataset: _Dataset) -> tuple[DataFrame, int, int] | None:
        """Return the redacted DataFrame with its deleted and changed row counts, or None if nothing needs erasing."""
        columns = [name.lower() for name in dataset.columns(self.spark)]
        key_columns = (
            ["review_id"]
            if "review_comment_message" in columns
            else ["customer_id", "order_id"]
        )
        join_key = next((name for name in key_columns if name in columns), None)
        if not join_key or not get_pii_columns(columns):
            return None
        df = dataset.read(self.spark)
        pii_columns = get_pii_columns(df.columns)
        has_pii = greatest(lit(False), *map(isnotnull, pii_columns))
        candidate_df, unaffected_df = self.sieves[join_key].split(df)
        affected_count = lookup_join(
            candidate_df.where(has_pii), self.keys[join_key], join_key, "left_semi"
        ).count()
        if not affected_count:
            return None
        flagged_df = lookup_join(
            candidate_df, self.keys[join_key].withColumn(_EXPIRED, lit(True)), join_key
        )
        if "order_id" not in columns:
            return (
                unaffected_df.union(
                    flagged_df.where(isnull(_EXPIRED)).select(df.columns)
                ),
                affected_count,
                0,
            )
        redacted_df = flagged_df.withColumns(
            {name: when(isnull(_EXPIRED), col(name)) for name in pii_columns}
        )
        return unaffected_df.union(redacted_df.select(df.columns)), 0, affected_count


def _find_expired_keys(
    spark: SparkSession, bronze: Bronze, cutoff: str, store: Store
) -> tuple[dict[str, DataFrame], dict[str, KeySieve]]:
    tables = bronze.read(spark, ["shop_orders", "order_reviews"])
    is_before_cutoff = (field("purchase_date") < lit(cutoff).cast("date")).eqNullSafe(
        True
    )
    orders = store(
        tables["shop_orders"].select(
            "order_id", "customer_id", is_before_cutoff.alias("is_old")
        )
    )
    customers = (
        orders.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(every("is_old").alias("has_expired"))
    )
    expired_keys, key_filters = {}, {}

    def register_keys(df: DataFrame, key: str) -> None:
        expired_keys[key] = store(df.select(key).distinct())
        key_filters[key] = KeySieve.of(expired_keys[key], key, store)

    def filter_expired(df: DataFrame, key: str) -> DataFrame:
        return semi_join(key_filters[key].split(df)[0], expired_keys[key], key)

    register_keys(customers.where("has_expired"), "customer_id")
    register_keys(filter_expired(orders, "customer_id"), "order_id")
    register_keys(filter_expired(tables["order_reviews"], "order_id"), "review_id")
    return expired_keys, key_filters


def _discover_datasets(spark: SparkSession, lake: Lake) -> list[_Dataset]:
    storage = Storage(spark)
    datasets = [
        _Dataset(path, is_csv=True)
        for pattern in _CSV_GLOBS
        for path in storage.find(lake.root, pattern)
    ]
    markers = (
        marker
        for pattern in _PARQUET_GLOBS
        for marker in storage.find(lake.root, f"{pattern}_SUCCESS")
    )
    for folder in (marker.rpartition("/")[0] for marker in markers):
        if not folder.endswith(".csv") and not all(
            map(is_hidden, storage.names(folder))
        ):
            datasets.append(_Dataset(folder, is_csv=False))
    return datasets
