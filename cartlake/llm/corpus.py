"""Read a corpus and filter its documents without shuffling the text of non-matching rows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, max_by, struct

from cartlake.llm.batches import (
    BATCH_BYTES,
    Columns,
    computed_struct,
    map_batches,
    named,
)
from cartlake.llm.words import mix64
from cartlake.operators.skew import estimate_size_bytes
from cartlake.session import get_conf_bytes, enable_skew_splitting
from cartlake.sources.storage import join_path

# Caps the Bloom filter at 32 MiB when broadcast and 48 MiB while being collected to the driver.
_MOST_FILTER_WORDS = 1 << 22
# Target and maximum keys per 64-bit word, giving false positive rates of about 2% and 50%.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 6, 32
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@dataclass(frozen=True)
class KeyFilter:
    """Bloom filter over 64-bit keys, used to drop most non-matching rows before a join shuffles them.

    Its size is capped, so more keys raise the false positive rate, which affects only performance. If the filter would
    not be selective enough to justify its cost, it is not built: `words` is None and every key passes.
    """

    words: Broadcast | None

    @classmethod
    def of(cls, stored: DataFrame) -> "KeyFilter":
        """Build a filter from a materialized single-column DataFrame."""
        key_count = stored.count()
        if key_count > _MOST_KEYS_PER_WORD * _MOST_FILTER_WORDS:
            return cls(None)
        words = np.zeros(
            min(key_count // _KEYS_PER_WORD + 1, _MOST_FILTER_WORDS), np.uint64
        )

        def compute_masks(keys: pa.Array, length: int = len(words)) -> Columns:
            word_indices, masks = _compute_bloom_masks(keys.to_numpy(), length)
            return {"place": word_indices, "bits": masks.view(np.int64)}

        key_masks = map_batches(stored.dropna(), compute_masks, "place int, bits long")
        merged_masks = (
            key_masks.groupBy("place").agg(bit_or("bits").alias("bits")).toArrow()
        )
        words[merged_masks["place"].to_numpy()] = (
            merged_masks["bits"].to_numpy().view(np.uint64)
        )
        return cls(stored.sparkSession.sparkContext.broadcast(words))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that might be in the filter. Runs inside a task."""
        if self.words is None:
            return np.ones(len(keys), bool)
        word_indices, masks = _compute_bloom_masks(keys, len(self.words.value))
        return self.words.value[word_indices] & masks == masks

    def may_hold(self, spark: SparkSession, key: Column) -> Column:
        """Return `passes` as a column predicate. Null keys evaluate to false."""

        def probe(keys: pa.Array) -> Columns:
            return {
                "passes": self.passes(keys.fill_null(0).to_numpy())
                & np.asarray(keys.is_valid())
            }

        return computed_struct(spark, probe, "passes boolean", key.cast("long"))[
            "passes"
        ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory, repartitioning it for parallelism if needed."""
    return repartition_if_small(
        spark.read.parquet(join_path(data_dir, f"{name}.parquet"))
    )


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a table backed by one small file, which would otherwise be processed on a single core."""
    spark = table.sparkSession
    files = table.inputFiles()
    if len(files) != 1 or not BATCH_BYTES < estimate_size_bytes(
        table
    ) <= get_conf_bytes(spark, _MAX_PARTITION_BYTES_KEY):
        return table
    return table.repartition(
        min(
            spark.sparkContext.defaultParallelism,
            estimate_size_bytes(table) // BATCH_BYTES,
        )
    )


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, as required by the operators that compare documents.

    Rows with a null ID are dropped. Among duplicates, the row whose text sorts last is kept.
    """
    df = documents.where(col("doc_id").isNotNull())
    if df.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        return df
    sort_key = struct(col("text").cast("string"))
    return (
        df.groupBy("doc_id")
        .agg(max_by(struct(*map(named, df.columns)), sort_key).alias("row"))
        .select("row.*")
    )


def split_by_bloom_filter(
    df: DataFrame, key: Column, stored_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` might be in the materialized single-column `stored_keys`, and the rest."""
    bloom_filter = KeyFilter.of(stored_keys)
    if bloom_filter.words is None:
        return df, df.limit(0)
    is_candidate = bloom_filter.may_hold(df.sparkSession, key)
    return df.where(is_candidate), df.where(~is_candidate)


def exclude_stored_keys(
    df: DataFrame, key: Column, stored_keys: DataFrame
) -> DataFrame:
    """Anti-join `df` on `key` against the materialized single-column `stored_keys`, preserving all columns."""
    candidates, non_candidates = split_by_bloom_filter(df, key, stored_keys)
    join_key = make_unique_column_name(df, "unwanted")
    enable_skew_splitting(df.sparkSession)
    return non_candidates.union(
        candidates.join(stored_keys.toDF(join_key), key == col(join_key), "left_anti")
    )


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _compute_bloom_masks(
    keys: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bitmask. A key hashes to three bit positions within one 64-bit word."""
    hashes, one = mix64(keys), np.uint64(1)
    bit1, bit2, bit3 = (
        one << (hashes >> np.uint64(shift) & np.uint64(63)) for shift in (0, 6, 12)
    )
    return ((hashes >> np.uint64(32)) * np.uint64(length) >> np.uint64(32)).astype(
        np.int64
    ), bit1 | bit2 | bit3
