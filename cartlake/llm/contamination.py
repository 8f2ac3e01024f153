"""Detect benchmark contamination in documents using greedy string tiling (Wise, 1993).

The longest run of words common to an item and a document becomes a tile, and the search repeats on the unmarked words.
Tiles can appear in any order and anywhere in the document, so an item is still detected when its sentences are
reordered or interleaved with other text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    flatten,
    octet_length,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from cartlake.llm.batches import Columns, rows_to_columns, map_batches, sanitize_text
from cartlake.llm.corpus import KeyFilter, split_by_bloom_filter, exclude_stored_keys
from cartlake.llm.words import (
    Lists,
    RollingHash,
    Words,
    counts_to_offsets,
    concat_ranges,
    hash_shingles,
)
from cartlake.operators.joins import lookup_join
from cartlake.workspace import Store, pin_as_table, scratch_tables

BLOCK_BYTES = 16 << 20

_WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"
_ITEM_SEEDS_SCHEMA = "seed long, item_hash long, start long, needed double"
_TILES_SCHEMA = "array<struct<item_start: int, start: int, length: int>>"

Tile = tuple[int, int, int]
"""A matching run of words, as (item offset, document offset, length)."""


@dataclass(frozen=True)
class TilingRule:
    """Match thresholds: tiles of at least `min_tile` words must cover a `min_coverage` fraction of an item's words.

    To avoid chance matches, tiles must also cover `min_words` words, or the entire item if it is shorter. Words are
    lowercased runs of letters and digits, so matching ignores punctuation and formatting.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    min_words: int = 10

    def words_needed(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the minimum number of covered words required for each item, given its word count."""
        return np.maximum(
            np.ceil(word_counts * self.min_coverage - 1e-9),
            np.minimum(word_counts, self.min_words),
        )


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: TilingRule = TilingRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and matched item: `doc_id`, `text_hash`, `item_id`, `coverage` and `tiles`.

    The benchmark (`item_id`, `text`) is broadcast if its text fits in `block_bytes`. A larger one is never collected:
    its seed n-grams are joined to those of the documents, and each text is tiled only against its candidate items.

    Rows are evaluated independently regardless of `doc_id`, and other columns are ignored. Items are deduplicated by
    text, keeping the smallest ID. On either side, null texts, texts shorter than a tile and empty tables produce no
    matches. Ties between equal-length runs are broken by earliest position in the item, then in the document.
    """
    spark = documents.sparkSession
    text_hash = xxhash64(sanitize_text()).alias("text_hash")
    texts = documents.select(
        col("doc_id").cast("long"), text_hash, sanitize_text().alias("text")
    )
    items = benchmark.groupBy(sanitize_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    columns = "doc_id", "text_hash", "item_id", "coverage", "tiles"
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, text_hash long, item_id {id_type}, coverage double, tiles {_TILES_SCHEMA}"

    def to_columns(
        ids: pa.Array, hashes: pa.Array, matches: Iterator[tuple]
    ) -> Columns:
        return rows_to_columns(
            [(ids[i].as_py(), hashes[i].as_py(), *match) for i, *match in matches],
            *columns,
        )

    if (
        benchmark.agg(zeroifnull(F.sum(octet_length(sanitize_text())))).first()[0]
        <= block_bytes
    ):
        index = spark.sparkContext.broadcast(_BenchmarkIndex(items.toArrow(), rule))
        return map_batches(
            texts,
            lambda ids, hashes, batch: to_columns(
                ids, hashes, index.value.found_in(batch)
            ),
            schema,
        )

    def verify_candidates(
        ids: pa.Array, hashes: pa.Array, batch: pa.Array, item_lists: pa.ListArray
    ) -> Columns:
        indexes = (
            _BenchmarkIndex(pa.Table.from_struct_array(item_list.values), rule)
            for item_list in item_lists
        )
        matches = (
            (i, *match)
            for i, index in enumerate(indexes)
            for _, *match in index.found_in(batch[i : i + 1])
        )
        return to_columns(ids, hashes, matches)

    with scratch_tables(spark) as store:
        candidates = store(_candidates(texts, store(items), rule, store))
        candidate_texts, _ = split_by_bloom_filter(
            texts, col("text_hash"), candidates.select("text_hash")
        )
        joined = lookup_join(candidate_texts, candidates, "text_hash", "inner").select(
            *texts.columns, "items"
        )
        return pin_as_table(map_batches(joined, verify_candidates, schema))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: TilingRule = TilingRule()
) -> DataFrame:
    """Drop documents matched by `find_benchmark_items`, preserving all columns."""
    matched_hashes = pin_as_table(
        find_benchmark_items(documents, benchmark, rule).select("text_hash").distinct()
    )
    return exclude_stored_keys(documents, xxhash64(sanitize_text()), matched_hashes)


def greedy_tiles(item: np.ndarray, text: np.ndarray, min_tile: int) -> list[Tile]:
    """Tile two sequences of word hashes, longest run first.

    Karp-Rabin rolling hashes check in one pass whether the unmarked words share a run of a given length, and binary
    search finds the maximum length. Matching pairs are never materialized, even for highly repetitive texts.
    """
    sequences = _UnmarkedWords(item), _UnmarkedWords(text)

    def find_first_match(length: int) -> Tile | None:
        (item_starts, item_hashes), (text_starts, text_hashes) = (
            sequence.runs(length) for sequence in sequences
        )
        start_by_hash = dict(
            zip(text_hashes[::-1].tolist(), text_starts[::-1].tolist())
        )
        item_runs = zip(item_starts.tolist(), item_hashes.tolist())
        return next(
            (
                (start, start_by_hash[key], length)
                for start, key in item_runs
                if key in start_by_hash
            ),
            None,
        )

    tiles = []
    upper_bound = min(len(item), len(text)) + 1
    while best_match := find_first_match(min_tile):
        while best_match[2] + 1 < upper_bound:
            length = (best_match[2] + upper_bound) // 2
            if longer_match := find_first_match(length):
                best_match = longer_match
            else:
                upper_bound = length
        for sequence, start in zip(sequences, best_match):
            sequence.mark(start, best_match[2])
        tiles.append(best_match)
    return tiles


class _UnmarkedWords:
    """Tracks the words in a sequence that are not yet covered by a tile."""

    def __init__(self, words: np.ndarray) -> None:
        self._hashes = RollingHash(words)
        self._marks_before = np.zeros(len(words) + 1, np.int64)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(
            self._marks_before[length:] == self._marks_before[:-length]
        )
        return starts, self._hashes.at(starts, length)

    def mark(self, start: int, length: int) -> None:
        self._marks_before += np.clip(
            np.arange(len(self._marks_before)) - start, 0, length
        )


class _BenchmarkIndex:
    """Inverted index of benchmark items by seed, where a seed is an n-gram of `min_tile` words."""

    def __init__(self, items: pa.Table, rule: TilingRule) -> None:
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._words = _words(items["text"].combine_chunks())
        self._needed = rule.words_needed(self._words.counts)
        seeds = hash_shingles(self._words, rule.min_tile)
        self._seeds, seed_ids, counts = np.unique(
            seeds.values, return_inverse=True, return_counts=True
        )
        self._seeds_of_item = Lists(seed_ids.astype(np.int32), seeds.bounds)
        positions = concat_ranges(self._words.bounds[:-1], seeds.counts)[
            np.argsort(seeds.values)
        ]
        self._places = Lists(positions.astype(np.int32), counts_to_offsets(counts))

    @cached_property
    def _seed_index(self) -> pd.Index:
        return pd.Index(self._seeds)

    def found_in(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, object, float, list[Tile]]]:
        """Yield (text index, item ID, coverage, tiles) for each benchmark item found in each text."""
        words = _words(texts)
        seeds = hash_shingles(words, self._rule.min_tile)
        seed_ids = Lists(self._seed_index.get_indexer(seeds.values), seeds.bounds)
        for text_idx in np.flatnonzero(
            seed_ids.where(seed_ids.values >= 0).counts
        ).tolist():
            starts = np.flatnonzero(seed_ids[text_idx] >= 0)
            starts = starts[np.argsort(seed_ids[text_idx][starts])]
            matched_seeds = seed_ids[text_idx][starts]
            for item_idx in self._promising(np.unique(matched_seeds)):
                # Use only this item's seeds, so a text quoting thousands of items is not rescanned for each one.
                item_seeds = np.unique(self._seeds_of_item[item_idx]).astype(
                    matched_seeds.dtype
                )
                lo = np.searchsorted(matched_seeds, item_seeds)
                hi = np.searchsorted(matched_seeds, item_seeds, "right")
                positions, hashes = _select_seed_words(
                    words[text_idx],
                    starts[concat_ranges(lo, hi - lo)],
                    self._rule.min_tile,
                )
                tiles = greedy_tiles(self._words[item_idx], hashes, self._rule.min_tile)
                covered_count = sum(length for _, _, length in tiles)
                if covered_count >= self._needed[item_idx]:
                    text_tiles = [
                        (item_start, int(positions[start]), length)
                        for item_start, start, length in tiles
                    ]
                    yield text_idx, self._ids[item_idx], covered_count / len(
                        self._words[item_idx]
                    ), text_tiles

    def _promising(self, seed_ids: np.ndarray) -> np.ndarray:
        """Return indices of items whose seed coverage, an upper bound on tile coverage, meets the threshold."""
        positions = np.sort(self._places.take(seed_ids).values)
        word_counts = np.minimum(
            np.diff(positions, append=positions[-1] + self._rule.min_tile),
            self._rule.min_tile,
        )
        items, offsets = np.unique(
            np.searchsorted(self._words.bounds, positions, "right") - 1,
            return_index=True,
        )
        return items[np.add.reduceat(word_counts, offsets) >= self._needed[items]]


def _words(texts: pa.Array) -> Lists:
    return Words.made_of(_WORD_CHARACTERS, pc.utf8_lower(texts)).hashes()


def _select_seed_words(
    words: np.ndarray, starts: np.ndarray, min_tile: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and hashes of the words covered by seeds, marking each gap with a non-matching sentinel."""
    positions = np.unique(starts[:, None] + np.arange(min_tile))
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    return np.insert(positions, gaps, -1), np.insert(words[positions], gaps, 0)


def _candidates(
    texts: DataFrame, items: DataFrame, rule: TilingRule, store: Store
) -> DataFrame:
    """Return the candidate `items` for each `text_hash`: those whose seed coverage meets the threshold."""

    def extract_item_seeds(hashes: pa.Array, batch: pa.Array) -> Columns:
        words = _words(batch)
        seeds = hash_shingles(words, rule.min_tile)
        return {
            "seed": seeds.values.view(np.int64),
            "item_hash": hashes.to_numpy()[seeds.owners],
            "start": concat_ranges(np.zeros(len(seeds), np.int64), seeds.counts),
            "needed": rule.words_needed(words.counts)[seeds.owners],
        }

    hashed_items = items.select(xxhash64("text").alias("item_hash"), "text", "item_id")
    item_seeds = store(
        map_batches(
            hashed_items.drop("item_id"), extract_item_seeds, _ITEM_SEEDS_SCHEMA
        )
    )
    bloom_filter = KeyFilter.of(item_seeds.select("seed"))

    def extract_text_seeds(hashes: pa.Array, batch: pa.Array) -> Columns:
        seeds = hash_shingles(_words(batch), rule.min_tile)
        seeds = seeds.where(bloom_filter.passes(seeds.values)).distinct()
        return {
            "seed": seeds.values.view(np.int64),
            "text_hash": hashes.to_numpy()[seeds.owners],
        }

    text_seeds = map_batches(
        texts.select("text_hash", "text"),
        extract_text_seeds,
        "seed long, text_hash long",
    ).distinct()
    positions = F.sequence("start", col("start") + rule.min_tile - 1)
    covered_count = size(array_distinct(flatten(collect_list(positions)))).alias(
        "covered"
    )
    pairs = (
        text_seeds.join(item_seeds, "seed")
        .groupBy("text_hash", "item_hash", "needed")
        .agg(covered_count)
    )
    candidates = lookup_join(
        pairs.where(col("covered") >= col("needed")), hashed_items, "item_hash", "inner"
    )
    return candidates.groupBy("text_hash").agg(
        collect_list(struct("item_id", "text")).alias("items")
    )
