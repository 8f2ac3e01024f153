"""Passage-level deduplication across documents using compact windows (Peng et al., 2023).

For a given hash function, the Cartesian tree of a text's shingles has the minimum hash at its root and the text on
either side as subtrees. Every span that contains a node's shingle and lies within its subtree has the same min-hash,
so one compact window represents them all, and a text has only about two windows per passage length.

Each window is first joined to the corpus's first window with the same min-hash. Where the windows of enough hash
functions overlap, the corresponding passages are fetched and compared. A window that still has uncovered words is then
compared with all other earlier documents that share its min-hash. Spans on which all hash functions agree are also
checked by exact hash, so that no exact duplicate is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from cartlake.llm.batches import (
    Columns,
    rows_to_columns,
    map_batches,
    sanitize_text,
    with_batch_columns,
)
from cartlake.llm.corpus import KeyFilter, deduplicate_by_doc_id, split_by_bloom_filter
from cartlake.llm.excerpts import Excerpts, ShingleRuns
from cartlake.llm.words import (
    Lists,
    RollingHash,
    Words,
    counts_to_offsets,
    count_interval_coverage,
    find_first_occurrences,
    mix64,
    concat_ranges,
    hash_shingles,
)
from cartlake.operators.joins import lookup_join
from cartlake.session import settings
from cartlake.workspace import Store, pin_as_table, scratch_tables

# Ties between equal shingles are broken by position times this number, keeping the tree of a repetitive text shallow.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Approximate number of excerpts per side in one task. A signature with more is split across several tasks.
_TILE_EXCERPTS = 4096
# Approximate number of excerpt pairs compared at once, which bounds the memory usage of a search.
_PAIR_BATCH_SIZE = 8192
# Requests with at least this many words are faster to compare individually; shorter ones are batched.
_LONG_REQUEST = 1024
# Every step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_WINDOWS_SCHEMA = "array<struct<signature: long, first: int, last: int>>"
_SPANS_SCHEMA = "array<struct<start: int, stop: int>>"
_REQUESTS_SCHEMA = "array<struct<start: int, stop: int, source_id: long, source_start: int, source_stop: int>>"
_SPAN_HASHES_SCHEMA = "array<struct<start: int, hash: long, is_cut: boolean>>"
_PASSAGES_SCHEMA = (
    "array<struct<start: int, stop: int, source_id: long, similarity: double>>"
)


@dataclass(frozen=True)
class PassageRule:
    """A passage is a duplicate if it has at least `min_words` and Jaccard `similarity` to one in an earlier document.

    Similarity is computed over sets of `width`-word shingles. Words are split on ASCII whitespace, with A to Z
    lowercased. A passage becomes a candidate when `agreeing` of the `hashes` functions find its min-hash elsewhere.
    This is guaranteed for exact duplicates. With the defaults, recall is 94% for minimum-length passages exactly at
    the threshold, and higher for all others.

    Length and similarity apply to the whole passage. Runs of more than `width` new words within it are kept, and
    the parts around them count as duplicates regardless of their length.
    """

    min_words: int = 50
    similarity: float = 0.8
    width: int = 5
    hashes: int = 5
    agreeing: int = 3

    def __post_init__(self) -> None:
        if not (
            1 <= self.width <= self.min_words
            and 1 <= self.agreeing <= self.hashes
            and 0 < self.similarity <= 1
        ):
            raise ValueError(f"{self} cannot be met")

    @property
    def min_shingles(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.width + 1


def find_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Find passages that also occur in a document with a smaller id.

    Returns `doc_id`, `start`, `stop`, `source_id` and `similarity`. `start` and `stop` are zero-based word offsets,
    and passages may overlap. Repetition within a single text is not reported, and null or short texts have no
    passages. Rows with a null id are ignored, as are all columns except `doc_id` and `text`. For duplicate ids, the
    greatest text is used. Empty input produces empty output.
    """
    texts = deduplicate_by_doc_id(
        documents.select(col("doc_id").cast("long"), "text")
    ).select("doc_id", sanitize_text())
    with settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF), scratch_tables(
        documents.sparkSession
    ) as store:
        first_windows = store(_find_first_windows(texts, rule))
        windows = store(_find_shared_windows(texts, first_windows, rule))
        candidates = store(_find_candidates(windows, rule))
        words = store(_get_comparison_words(texts, windows, candidates, store))
        comparisons = store(_verify_candidates(words, candidates, rule))
        verified = comparisons.select("doc_id", inline("passages"))
        other_matches = _from_other_holders(words, windows, comparisons, rule, store)
        return pin_as_table(
            verified.union(other_matches).union(
                _find_remaining_exact_matches(comparisons, rule)
            )
        )


def remove_repeated_passages(
    documents: DataFrame,
    rule: PassageRule = PassageRule(),
    count_column: str = "n_removed_words",
) -> DataFrame:
    """Remove the passages found by `find_repeated_passages` from `text`, keeping each only in its first document.

    All columns are preserved, and the number of removed words is added as `count_column`, replacing any column of
    that name. Each passage is removed with its trailing whitespace; the rest of the text is unchanged. A fully
    duplicated text becomes empty. Rows are deduplicated by id, and rows with a null id or text pass through.
    """
    passages = find_repeated_passages(documents, rule)
    deduplicated = deduplicate_by_doc_id(documents).drop(count_column)
    candidates, unchanged = split_by_bloom_filter(
        deduplicated, col("doc_id"), passages.select("doc_id")
    )
    unchanged = unchanged.union(documents.drop(count_column).where(isnull("doc_id")))

    # Store the spans under `count_column`: it is about to be replaced, so it is the only name that cannot collide.
    spans = passages.groupBy("doc_id").agg(
        collect_list(struct("start", "stop")).alias(count_column)
    )
    cleaned = with_batch_columns(
        # A broadcast join would run the filter and the removal in one task, doubling an executor's Python workers.
        lookup_join(candidates, spans.hint("merge"), "doc_id"),
        lambda texts, spans: dict(
            zip(("text", count_column), _remove_spans(texts, spans))
        ),
        f"text string, {count_column} long",
        make_valid_utf8(col("text").cast("string")),
        col(count_column),
    )
    return unchanged.withColumn(count_column, lit(0).cast("long")).unionByName(cleaned)


def build_compact_windows(
    hashes: Lists, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, root and stop of every Cartesian subtree of each list with at least `min_length` values.

    All trees in a batch are built together, level by level from the roots. Positions index `hashes.values`.
    """
    positions = concat_ranges(np.zeros(len(hashes), np.int64), hashes.counts).view(
        np.uint64
    )
    keys = np.append(
        hashes.values & ~_LOW_32_BITS_MASK
        | positions * np.uint64(_HASH_MULTIPLIER) & _LOW_32_BITS_MASK,
        np.uint64(0),
    )
    offsets = hashes.bounds[:-1]
    starts = hashes.bounds[:-1]
    stops = hashes.bounds[1:]
    levels = [np.zeros((3, 0), np.int64)]
    while (has_min_length := stops - starts >= min_length).any():
        offsets = offsets[has_min_length]
        starts = starts[has_min_length]
        stops = stops[has_min_length]
        min_keys = np.minimum.reduceat(
            keys[: stops[-1] + 1], _interleave(starts, stops)
        )[0::2]
        nodes = offsets + (
            min_keys * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_BITS_MASK
        ).view(np.int64)
        levels.append(np.stack([starts, nodes, stops]))
        offsets = np.repeat(offsets, 2)
        starts = _interleave(starts, nodes + 1)
        stops = _interleave(nodes, stops)
    return tuple(np.concatenate(levels, axis=1))


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.stack([even, odd], axis=1).ravel()


def _words(texts: pa.Array) -> Lists:
    """Hash each word to 32 bits. Passages are shuffled in this form and compared several words at a time."""
    hashes = Words.between_spaces(pc.ascii_lower(texts)).hashes()
    return Lists(hashes.values.astype(np.int32), hashes.bounds)


def _hash_spans(words: np.ndarray, length: int) -> np.ndarray:
    return RollingHash(mix64(words)).at(np.arange(len(words) - length + 1), length)


def _compute_windows(
    ids: pa.Array, texts: pa.Array, rule: PassageRule
) -> dict[str, np.ndarray]:
    """Compute the compact windows for all hash functions.

    Longer passages are composed of minimum-length ones, so a window is defined by the `first` and `last` word at
    which one of those starts. The `signature` identifies the hash function and the min-hash shingle at `centre`.
    """
    shingles = hash_shingles(
        Words.between_spaces(pc.ascii_lower(texts)).hashes(), rule.width
    )
    windows = []
    for seed in mix64(np.arange(rule.hashes)):
        hashes = Lists(mix64(shingles.values ^ seed), shingles.bounds)
        starts, centres, stops = build_compact_windows(hashes, rule.min_shingles)
        first = np.maximum(starts, centres - rule.min_shingles + 1)
        last = np.minimum(centres, stops - rule.min_shingles)
        windows.append(
            np.stack([hashes.values[centres].view(np.int64), centres, first, last])
        )
    windows = np.concatenate(windows, axis=1)
    signatures, centres, first, last = windows[:, np.argsort(windows[1])]
    doc_indices = np.searchsorted(shingles.bounds, centres, "right") - 1
    positions = {"centre": centres, "first": first, "last": last}
    doc_positions = {
        name: (values - shingles.bounds[doc_indices]).astype(np.int32)
        for name, values in positions.items()
    }
    return {
        "signature": signatures,
        "doc_id": ids.to_numpy()[doc_indices],
        **doc_positions,
    }


def _find_first_windows(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each shared signature's document count (`texts`) and first occurrence (`source_id`, `source_centre`)."""

    def compute_distinct_windows(ids: pa.Array, batch: pa.Array) -> Columns:
        windows = _compute_windows(ids, batch, rule)
        first_indices, _ = find_first_occurrences(
            windows["signature"].view(np.uint64) + mix64(windows["doc_id"])
        )
        return {name: values[first_indices] for name, values in windows.items()}

    by_signature = map_batches(
        texts, compute_distinct_windows, "signature long, doc_id long, centre int"
    ).groupBy("signature")
    source_columns = F.min("doc_id").alias("source_id"), min_by(
        "centre", "doc_id"
    ).alias("source_centre")
    return by_signature.agg(*source_columns, count("*").alias("texts")).where(
        col("texts") > 1
    )


def _find_shared_windows(
    texts: DataFrame, first_windows: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the windows whose signature occurs in multiple documents, joined to its first occurrence.

    Texts with too few potentially shared windows are filtered out before the join.
    """
    signature_filter = KeyFilter.of(first_windows.select("signature"))

    def prefilter_windows(ids: pa.Array, batch: pa.Array) -> Columns:
        windows = _compute_windows(ids, batch, rule)
        hits = np.flatnonzero(signature_filter.passes(windows["signature"]))
        _, doc_indices = find_first_occurrences(windows["doc_id"][hits])
        selected = hits[
            _has_min_overlaps(
                doc_indices,
                windows["first"][hits],
                windows["last"][hits],
                rule.agreeing,
            )
        ]
        return {name: values[selected] for name, values in windows.items()}

    windows = map_batches(
        texts,
        prefilter_windows,
        "signature long, doc_id long, centre int, first int, last int",
    )
    return lookup_join(windows, first_windows, "signature", "inner")


def _has_min_overlaps(
    doc_indices: np.ndarray, first: np.ndarray, last: np.ndarray, min_overlaps: int
) -> np.ndarray:
    """Flag windows with a passage start covered by at least `min_overlaps` hash functions in the same text.

    This is the interval join. Windows of one hash function never overlap, so counting windows counts functions.
    """
    lengths = np.zeros(doc_indices.max(initial=-1) + 1, np.int64)
    np.maximum.at(lengths, doc_indices, last + 1)
    offsets = counts_to_offsets(lengths)
    starts = offsets[doc_indices] + first
    stops = offsets[doc_indices] + last + 1
    overlap_prefix_sum = counts_to_offsets(
        count_interval_coverage(starts, stops, offsets[-1]) >= min_overlaps
    )
    return overlap_prefix_sum[stops] > overlap_prefix_sum[starts]


def _find_candidates(windows: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each candidate document's comparison `requests` and the `unanimous` starts matched by all hash functions.

    `common` holds the requests' windows whose signature also occurs in a third document.
    """
    is_first = (col("doc_id") == col("source_id")) & (
        col("centre") == col("source_centre")
    )
    shift = (col("source_centre") - col("centre")).alias("shift")
    hits = sort_array(
        collect_list(struct("source_id", shift, "first", "last", "signature", "texts"))
    )

    def plan_comparisons(ids: pa.Array, hit_lists: pa.ListArray) -> Columns:
        source_ids, shifts, first, last, signatures, doc_counts = (
            field.to_numpy() for field in hit_lists.flatten().flatten()
        )
        indices = Lists(
            np.arange(len(source_ids)),
            counts_to_offsets(pc.list_value_length(hit_lists).to_numpy()),
        )
        is_candidate = _has_min_overlaps(indices.owners, first, last, rule.agreeing) & (
            source_ids != ids.to_numpy()[indices.owners]
        )
        requests = [
            list(
                _build_comparison_requests(
                    source_ids[i], shifts[i], first[i], last[i], rule
                )
            )
            for i in indices.where(is_candidate)
        ]
        unanimous = [
            _runs(
                count_interval_coverage(first[i], last[i] + 1, last[i].max() + 1)
                == rule.hashes
            )
            for i in indices
        ]
        common_indices = indices.where(is_candidate & (doc_counts > 2))
        common = [
            list(zip(signatures[i].tolist(), first[i].tolist(), last[i].tolist()))
            for i in common_indices
        ]
        return {
            "doc_id": ids,
            "requests": requests,
            "unanimous": unanimous,
            "common": common,
        }

    schema = f"doc_id long, requests {_REQUESTS_SCHEMA}, unanimous {_SPANS_SCHEMA}, common {_WINDOWS_SCHEMA}"
    candidates = map_batches(
        windows.where(~is_first).groupBy("doc_id").agg(hits), plan_comparisons, schema
    )
    return candidates.where(size("requests") + size("unanimous") > 0)


def _build_comparison_requests(
    source_ids: np.ndarray,
    shifts: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    rule: PassageRule,
) -> Iterator[tuple]:
    """Build requests from one text's sorted windows, merging nearby windows with the same source and shift.

    An insertion or deletion changes the shift within a passage, so adjacent requests also yield a merged request.
    """
    is_group_start = np.ones(len(source_ids), bool)
    is_group_start[1:] = (
        (np.diff(source_ids) != 0)
        | (np.diff(shifts) != 0)
        | (first[1:] > last[:-1] + 2 * rule.min_words)
    )
    group_starts = np.flatnonzero(is_group_start)
    stops = np.maximum.reduceat(last, group_starts) + rule.min_words
    groups = np.stack(
        [source_ids[group_starts], first[group_starts], stops, shifts[group_starts]],
        axis=1,
    ).tolist()
    merged_requests, active = [], []
    for source_id, start, stop, shift in sorted(groups):
        # The margin allows for inserted words, and for a min-hash shingle that occurs twice in the passage.
        low, high = (
            max(start + shift - rule.min_words, 0),
            stop + shift + rule.min_words,
        )
        yield start, stop, source_id, low, high
        active = [
            merged
            for merged in active
            if merged.source == source_id and start <= merged.stop + rule.min_words
        ]
        if merged := next(
            (merged for merged in active if low <= merged.high and merged.low <= high),
            None,
        ):
            merged.stop, merged.low, merged.high = (
                max(merged.stop, stop),
                min(merged.low, low),
                max(merged.high, high),
            )
            merged.parts += 1
        else:
            merged_requests.append(_MergedRequest(start, stop, source_id, low, high))
            active.append(merged_requests[-1])
    yield from (
        (merged.start, merged.stop, merged.source, merged.low, merged.high)
        for merged in merged_requests
        if merged.parts > 1
    )


@dataclass(slots=True)
class _MergedRequest:
    """A group of requests that are adjacent both in their text and in their source (from `low` to `high`)."""

    start: int
    stop: int
    source: int
    low: int
    high: int
    parts: int = 1


def _runs(mask: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(edges[0::2], edges[1::2]))


def _get_comparison_words(
    texts: DataFrame, windows: DataFrame, candidates: DataFrame, store: Store
) -> DataFrame:
    """Return the hashed `words` of the candidates and of every document they may be compared with."""
    required_ids = candidates.select(
        explode(array_union(col("requests.source_id"), array("doc_id"))).alias("doc_id")
    )
    id_filter = KeyFilter.of(
        store(
            required_ids.union(
                windows.where(col("texts") > 2).select("doc_id")
            ).distinct()
        )
    )

    def tokenize_batch(ids: pa.Array, batch: pa.Array) -> Columns:
        mask = id_filter.passes(ids.to_numpy())
        return {
            "doc_id": ids.filter(mask),
            "words": _words(batch.filter(mask)).to_arrow(),
        }

    return map_batches(texts, tokenize_batch, "doc_id long, words array<int>")


def _verify_candidates(
    words: DataFrame, candidates: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return each candidate's verified `passages` and the hashes of its unresolved unanimous spans (`unsettled`).

    `uncut` holds the common windows that contain a word not covered by those passages.
    """

    def verify_batch(
        ids: pa.Array,
        words: pa.ListArray,
        excerpts: pa.ListArray,
        unanimous: pa.ListArray,
        common: pa.ListArray,
    ) -> Columns:
        doc_words = Lists.from_arrow(words)
        *request_fields, source_words = excerpts.flatten().flatten()
        doc_indices, starts, stops, source_ids = (
            field.to_numpy()
            for field in (pc.list_parent_indices(excerpts), *request_fields)
        )
        lengths = np.minimum(stops, doc_words.counts[doc_indices]) - starts
        query_words = Lists(
            doc_words.values[
                concat_ranges(doc_words.bounds[doc_indices] + starts, lengths)
            ],
            counts_to_offsets(lengths),
        )
        passages = [[] for _ in doc_words]
        exact_ranges = [[] for _ in doc_words]
        requests = zip(doc_indices.tolist(), starts.tolist(), source_ids.tolist())
        results = _match_span_pairs(query_words, Lists.from_arrow(source_words), rule)
        for (doc_index, start, source_id), matches, exact_matches in zip(
            requests, *results
        ):
            passages[doc_index] += [
                (start + begin, start + end, source_id, score)
                for begin, end, score in matches
            ]
            exact_ranges[doc_index] += [
                (start + begin, start + end) for begin, end in exact_matches
            ]
        unresolved = [
            _find_unresolved_spans(*doc, rule)
            for doc in zip(doc_words, passages, exact_ranges, unanimous.to_pylist())
        ]
        uncovered = _find_uncovered_windows(common, doc_words.bounds, passages, rule)
        return {
            "doc_id": ids,
            "passages": passages,
            "unsettled": unresolved,
            "uncut": uncovered,
        }

    requests = candidates.select("doc_id", inline("requests"))
    # A source may be long and requested by many documents, so only the excerpts enter the next shuffle.
    excerpt = F.slice(
        "words", col("source_start") + 1, col("source_stop") - col("source_start")
    ).alias("words")
    with_sources = lookup_join(
        requests, words.withColumnRenamed("doc_id", "source_id"), "source_id", "inner"
    )
    request_struct = struct("start", "stop", "source_id", excerpt)
    excerpts = with_sources.groupBy("doc_id").agg(
        collect_list(request_struct).alias("excerpts")
    )
    joined = candidates.join(words, "doc_id").join(excerpts, "doc_id", "left")
    schema = f"doc_id long, passages {_PASSAGES_SCHEMA}, unsettled {_SPAN_HASHES_SCHEMA}, uncut {_WINDOWS_SCHEMA}"
    return map_batches(
        joined.select("doc_id", "words", "excerpts", "unanimous", "common"),
        verify_batch,
        schema,
    )


def _match_span_pairs(
    query_words: Lists, source_words: Lists, rule: PassageRule
) -> tuple[list[list[tuple]], list[list[tuple]]]:
    """Return the `_similar_spans` of each pair of lists and, if it has any, the ranges where exact matches start."""
    matches = [[] for _ in range(len(query_words))]
    exact_ranges = [[] for _ in range(len(query_words))]
    for pair in np.flatnonzero(query_words.counts >= _LONG_REQUEST):
        matches[pair] = _similar_spans(query_words[pair], source_words[pair], rule)
        exact_ranges[pair] = (
            _runs(_is_verbatim(query_words[pair], source_words[pair], rule))
            if matches[pair]
            else []
        )

    short_pairs = np.flatnonzero(query_words.counts < _LONG_REQUEST)
    query_excerpts, source_excerpts = (
        Excerpts(words.take(short_pairs), rule.width, rule.min_words)
        for words in (query_words, source_words)
    )
    pairs, *spans = query_excerpts.similar_spans(
        source_excerpts,
        query_excerpts.runs_shared_with(source_excerpts),
        rule.similarity,
    )
    for pair, begin, end, score in _columns_to_rows(short_pairs[pairs], *spans):
        matches[pair].append((begin, end, score))
    matched_pairs = np.unique(pairs)
    pairs, *spans = query_excerpts.verbatim_spans(
        matched_pairs, source_excerpts, matched_pairs
    )
    for pair, begin, end in _columns_to_rows(short_pairs[matched_pairs[pairs]], *spans):
        exact_ranges[pair].append((begin, end - rule.min_words + 1))
    return matches, exact_ranges


def _columns_to_rows(*columns: np.ndarray) -> Iterator[tuple]:
    return zip(*(column.tolist() for column in columns))


def _find_uncovered_windows(
    windows: pa.ListArray,
    offsets: np.ndarray,
    passages: list[list[tuple]],
    rule: PassageRule,
) -> pa.ListArray:
    """Return each text's windows that contain a word not covered by any of its passages."""
    spans = [
        (offset + start, offset + stop)
        for offset, doc_passages in zip(offsets, passages)
        for start, stop, *_ in doc_passages
    ]
    uncovered_prefix_sum = counts_to_offsets(
        count_interval_coverage(*np.reshape(spans, (-1, 2)).T, offsets[-1]) == 0
    )
    indices = Lists(
        np.arange(len(windows.flatten())),
        counts_to_offsets(pc.list_value_length(windows).to_numpy()),
    )
    first, last = (
        offsets[indices.owners] + field.to_numpy()
        for field in windows.flatten().flatten()[1:]
    )
    uncovered = indices.where(
        uncovered_prefix_sum[last + rule.min_words] > uncovered_prefix_sum[first]
    )
    return pa.ListArray.from_arrays(
        pa.array(uncovered.bounds, pa.int32()), windows.flatten().take(uncovered.values)
    )


def _from_other_holders(
    words: DataFrame,
    windows: DataFrame,
    comparisons: DataFrame,
    rule: PassageRule,
    store: Store,
) -> DataFrame:
    """Find passages around uncovered windows that occur in any earlier document with the same signature.

    Uncovered windows are the queries (`seeker`), and earlier documents are the sources (`holder`). Sources are
    deduplicated by excerpt. Both sides of a signature are salted into buckets, and each pair of buckets forms a tile.
    """
    start = greatest(col("first") - rule.min_words, lit(0))
    stop = col("last") + 2 * rule.min_words
    excerpt = F.slice("words", start + 1, stop - start).alias("words")
    overlapping = F.filter(
        "passages",
        lambda passage: (passage["start"] < stop) & (passage["stop"] > start),
    )
    covered_spans = flatten(
        transform(overlapping, lambda passage: array(passage["start"], passage["stop"]))
    ).alias("cuts")

    pending_docs = comparisons.where(size("uncut") > 0).select(
        "doc_id", "passages", "uncut"
    )
    uncovered = pending_docs.select("doc_id", inline("uncut"))
    queries = pending_docs.join(words, "doc_id").select(
        "doc_id", "words", "passages", inline("uncut")
    )
    query_struct = struct(
        "doc_id", start.alias("start"), "first", "last", excerpt, covered_spans
    )
    queries = queries.select("signature", query_struct.alias("seeker"))
    matching_windows = lookup_join(
        windows,
        uncovered.groupBy("signature").agg(F.max("doc_id").alias("last_seeker")),
        "signature",
        "inner",
    )
    source_windows = lookup_join(
        matching_windows.where(col("doc_id") < col("last_seeker")),
        words,
        "doc_id",
        "inner",
    )
    # Excerpts overlap heavily, so deduplicate them by hash and shuffle their words only when building the tiles.
    earliest = F.min(struct("doc_id", "first", "last")).alias("earliest")
    distinct_sources = store(
        source_windows.groupBy("signature", xxhash64(excerpt))
        .agg(earliest)
        .select("signature", "earliest.*")
    )
    source_struct = struct("doc_id", excerpt)
    sources = lookup_join(distinct_sources, words, "doc_id", "inner").select(
        "signature", source_struct.alias("holder")
    )

    def count_buckets(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("signature").agg(
            ceil(count("*") / _TILE_EXCERPTS).alias(f"{side}_parts")
        )

    bucket_counts = count_buckets(uncovered, "seeker").join(
        count_buckets(distinct_sources, "holder"), "signature"
    )
    skewed_signatures = store(
        bucket_counts.where(col("seeker_parts") * col("holder_parts") > 1)
    )

    def get_bucket_count(side: str) -> Column:
        return coalesce(f"{side}_parts", lit(1))

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(side), get_bucket_count(side)).alias(f"{side}_part")
        other_salts = explode(sequence(lit(0), get_bucket_count(other_side) - 1)).alias(
            f"{other_side}_part"
        )
        return lookup_join(df, skewed_signatures, "signature").select(
            "signature", side, salt, other_salts
        )

    def search_tiles(query_lists: pa.ListArray, source_lists: pa.ListArray) -> Columns:
        matches = list(_SourceSearch(query_lists, source_lists, rule).passages())
        return rows_to_columns(
            matches, "doc_id", "start", "stop", "source_id", "similarity"
        )

    salted = salt_and_replicate(queries, "seeker", "holder").unionByName(
        salt_and_replicate(sources, "holder", "seeker"), allowMissingColumns=True
    )
    tiles = salted.groupBy("signature", "seeker_part", "holder_part").agg(
        collect_list("seeker").alias("seekers"),
        sort_array(collect_list("holder")).alias("holders"),
    )
    schema = "doc_id long, start int, stop int, source_id long, similarity double"
    return map_batches(
        tiles.select("seekers", "holders"), search_tiles, schema
    ).distinct()


class _SourceSearch:
    """Search a batch of tiles, comparing each query with the earlier sources in its tile, in order.

    Sources are processed in batches of increasing size, since the first few usually cover all duplicated words.
    The search is vectorized across queries, so that no Python code runs per tile, query or pair.
    """

    def __init__(
        self, query_lists: pa.ListArray, source_lists: pa.ListArray, rule: PassageRule
    ) -> None:
        (*query_fields, query_words, covered_spans), (source_ids, source_words) = (
            query_lists.flatten().flatten(),
            source_lists.flatten().flatten(),
        )
        self._ids, self._starts, first, last, self._sources = (
            field.to_numpy() for field in (*query_fields, source_ids)
        )
        query_excerpts, source_excerpts = (
            Excerpts(Lists.from_arrow(words), rule.width, rule.min_words)
            for words in (query_words, source_words)
        )
        self._rule = rule
        self._ours = query_excerpts
        self._theirs = source_excerpts

        # Each query has a row of words and a row of shingles, padded with at least one trailing empty cell.
        lengths = query_excerpts.words.counts
        covered_spans = Lists.from_arrow(covered_spans)
        columns = np.arange(lengths.max(initial=rule.width) + 1)
        endpoints = np.clip(
            covered_spans.values - self._starts[covered_spans.owners], 0, len(columns)
        ) + covered_spans.owners * len(columns)
        is_covered = (
            count_interval_coverage(
                endpoints[0::2], endpoints[1::2], len(lengths) * len(columns)
            ).reshape(-1, len(columns))
            > 0
        )
        self._is_left = ~is_covered & (columns < lengths[:, None])
        doc_positions = columns + self._starts[:, None]
        self._in_window = (doc_positions >= first[:, None]) & (
            doc_positions < last[:, None] + rule.min_words
        )
        is_shingle = (
            columns[: len(columns) - rule.width + 1]
            < query_excerpts.tokens.counts[:, None]
        )
        self._is_new = np.zeros_like(is_shingle)
        self._is_new[is_shingle] = query_excerpts.is_new
        self._index(
            is_shingle,
            *(
                pc.list_parent_indices(side).to_numpy()
                for side in (query_lists, source_lists)
            ),
        )

    def _index(
        self, is_shingle: np.ndarray, query_tiles: np.ndarray, source_tiles: np.ndarray
    ) -> None:
        """Build an inverted index of source shingles. A query shingle's unread postings span `_first` to `_after`."""
        query_excerpts = self._ours
        source_excerpts = self._theirs
        num_sources = len(self._sources)
        positions = np.flatnonzero(source_excerpts.is_new)
        salted = [
            query_excerpts.tokens.values + mix64(query_tiles)[query_excerpts.owners]
        ]
        salted.append(
            source_excerpts.tokens.values[positions]
            + mix64(source_tiles)[source_excerpts.owners[positions]]
        )
        first_indices, shingle_ids = find_first_occurrences(np.concatenate(salted))
        query_shingles, source_shingles = np.split(
            shingle_ids, [len(query_excerpts.owners)]
        )
        first_indices = first_indices[first_indices < len(query_shingles)]
        positions = positions[source_shingles < len(first_indices)]
        source_shingles = source_shingles[source_shingles < len(first_indices)]
        source_shingles, self._places = np.divmod(
            np.sort(source_shingles * len(source_excerpts.owners) + positions),
            len(source_excerpts.owners),
        )
        self._holders = source_excerpts.owners[self._places]
        self._entries = source_shingles * num_sources + self._holders

        _, ranks = np.unique(np.append(self._ids, self._sources), return_inverse=True)
        query_keys, source_keys = np.split(
            np.append(query_tiles, source_tiles) * len(ranks) + ranks,
            [len(query_tiles)],
        )
        self._next, self._limits = source_tiles.searchsorted(
            query_tiles
        ), source_keys.searchsorted(query_keys)
        source_counts = np.bincount(source_shingles, minlength=len(first_indices))
        self._first, self._after, self._rows = np.zeros(
            (3, *is_shingle.shape), np.int64
        )
        self._first[is_shingle] = counts_to_offsets(source_counts)[query_shingles]
        self._after[is_shingle] = self._entries.searchsorted(
            query_shingles * num_sources + self._limits[query_excerpts.owners]
        )

        # A shingle common in its tile gets a dense row with its position in each source. The rest share an empty row.
        self._seats = np.arange(num_sources) - source_tiles.searchsorted(source_tiles)
        tile_sizes = (source_tiles.searchsorted(query_tiles, "right") - self._next)[
            query_excerpts.owners[first_indices]
        ]
        is_common = 16 * source_counts > tile_sizes
        row_offsets = counts_to_offsets(tile_sizes * is_common) + num_sources
        self._rows[is_shingle] = (row_offsets[:-1] * is_common)[query_shingles]
        self._table = np.full(
            row_offsets[-1],
            -2,
            np.min_scalar_type(-2 * source_excerpts.tokens.counts.max(initial=2)),
        )
        is_in_table = is_common[source_shingles]
        excerpt_positions = self._places - source_excerpts.tokens.bounds[self._holders]
        self._table[
            (row_offsets[source_shingles] + self._seats[self._holders])[is_in_table]
        ] = excerpt_positions[is_in_table]

    def passages(self) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield the passages in the query excerpts that match an earlier source and cover additional words."""
        rule = self._rule
        queries = np.arange(len(self._ids))
        batch_size = 16
        while len(queries):
            has_postings = self._after[queries] > self._first[queries]
            has_min_shingles = (
                has_postings.sum(axis=1) >= rule.similarity * rule.min_shingles
            )
            queries = queries[has_min_shingles]
            has_postings = has_postings[has_min_shingles]
            is_target = has_postings & self._has_sought_word(queries)
            gains = np.where(
                has_postings,
                1 - rule.similarity,
                -rule.similarity * self._is_new[queries],
            )
            can_match = _has_qualifying_span(gains, 0, has_postings, is_target, rule)
            queries = queries[can_match]
            is_target = is_target[can_match]
            pair_counts = np.minimum(
                self._limits[queries] - self._next[queries], batch_size
            )
            split_points = (
                np.flatnonzero(np.diff(pair_counts.cumsum() // _PAIR_BATCH_SIZE)) + 1
            )
            for query_chunk, target_chunk in zip(
                np.split(queries, split_points), np.split(is_target, split_points)
            ):
                yield from self._through_lot(query_chunk, target_chunk, batch_size)
            batch_size *= 4

    def _has_sought_word(self, queries: np.ndarray | int) -> np.ndarray:
        """Flag the shingles that contain an uncovered word of the window."""
        is_uncovered = self._is_left[queries] & self._in_window[queries]
        length = self._is_new.shape[1]
        return np.any(
            [
                is_uncovered[..., offset : offset + length]
                for offset in range(self._rule.width)
            ],
            axis=0,
        )

    def _through_lot(
        self, queries: np.ndarray, is_target: np.ndarray, batch_size: int
    ) -> Iterator[tuple]:
        """Yield passages from the next batch of sources, skipping those that cannot match a still-uncovered word.

        Sources are pruned using an upper bound on the similarity: every shared shingle counts toward it, and only
        first occurrences count against it.
        """
        rule = self._rule
        query_excerpts = self._ours
        source_excerpts = self._theirs
        rows, sources, positions = self._next_pairs(queries, is_target, batch_size)
        pair_queries = queries[rows]
        offsets = source_excerpts.tokens.bounds[sources]
        flat_positions = positions.ravel()
        is_shared = flat_positions >= 0
        is_break = np.diff(flat_positions) != 1
        run_starts = np.flatnonzero(is_shared & np.append(True, is_break))
        run_ends = np.flatnonzero(is_shared[:-1] & is_break)
        pairs, columns = np.divmod(run_starts, positions.shape[1])
        starts = query_excerpts.tokens.bounds[pair_queries][pairs] + columns
        runs = ShingleRuns(
            pairs,
            starts,
            starts + run_ends - run_starts + 1,
            offsets[pairs] + flat_positions[run_starts],
        )
        pairs, begins, ends, scores = query_excerpts.similar_spans(
            source_excerpts, runs, rule.similarity
        )

        uncovered_prefix_sum = (
            self._is_left[queries].cumsum(axis=1) - self._is_left[queries]
        )
        new_spans = np.flatnonzero(
            uncovered_prefix_sum[rows[pairs], ends]
            > uncovered_prefix_sum[rows[pairs], begins]
        )
        unique_pairs, inverse = np.unique(pairs[new_spans], return_inverse=True)
        is_shared = positions[unique_pairs] >= 0
        global_positions = positions[unique_pairs] + offsets[unique_pairs, None]
        gains = np.where(
            is_shared, 1.0, -rule.similarity * self._is_new[pair_queries[unique_pairs]]
        )
        penalties = rule.similarity * (
            global_positions - source_excerpts.repeats_before[global_positions]
        )
        new_spans = new_spans[
            _has_qualifying_span(
                gains,
                penalties,
                is_shared,
                is_target[rows[unique_pairs]],
                rule,
                rule.similarity,
            )[inverse]
        ]

        accepted_pair = None
        spans = (
            column[new_spans]
            for column in (pairs, pair_queries[pairs], begins, ends, scores)
        )
        for pair, query, begin, end, score in _columns_to_rows(*spans):
            is_uncovered = self._is_left[query, begin:end]
            if is_uncovered.any() and (
                pair == accepted_pair
                or (positions[pair] >= 0)[self._has_sought_word(query)].any()
            ):
                is_uncovered[:], accepted_pair, start = (
                    False,
                    pair,
                    int(self._starts[query]),
                )
                yield int(self._ids[query]), start + begin, start + end, int(
                    self._sources[sources[pair]]
                ), score

    def _next_pairs(
        self, queries: np.ndarray, is_target: np.ndarray, batch_size: int
    ) -> tuple[np.ndarray, ...]:
        """Advance each query past its next `batch_size` sources that contain a target shingle.

        Returns the pairs that share enough shingles. Each consists of an index into `queries`, a source, and the
        first position of each shingle in that source (negative if absent).
        """
        posting_starts = self._first[queries]
        posting_stops = self._after[queries]
        num_sources = len(self._sources)
        bounds = counts_to_offsets(self._limits[queries] - self._next[queries])
        offsets = bounds[:-1] - self._next[queries]
        counts, is_candidate = np.minimum(posting_stops - posting_starts, batch_size)[
            is_target
        ], np.zeros(bounds[-1], bool)
        is_candidate[
            offsets[is_target.nonzero()[0]].repeat(counts)
            + self._holders[concat_ranges(posting_starts[is_target], counts)]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        candidate_bounds = candidates.searchsorted(bounds)
        pair_counts = np.minimum(np.diff(candidate_bounds), batch_size)
        candidates = candidates[concat_ranges(candidate_bounds[:-1], pair_counts)]
        rows = np.arange(len(queries)).repeat(pair_counts)
        sources = candidates - offsets[rows]

        self._next[queries] = np.where(
            pair_counts < batch_size,
            self._limits[queries],
            sources[pair_counts.cumsum() - 1] + 1,
        )
        has_postings = posting_stops > posting_starts
        next_starts = posting_stops.copy()
        is_active = has_postings & (pair_counts == batch_size)[:, None]
        shingle_starts = (
            self._entries[posting_starts[is_active]] // num_sources * num_sources
        )
        next_starts[is_active] = self._entries.searchsorted(
            shingle_starts + self._next[queries][is_active.nonzero()[0]]
        )
        self._first[queries] = next_starts

        is_rare = has_postings & (self._rows[queries] == 0)
        counts = (next_starts - posting_starts)[is_rare]
        postings = concat_ranges(posting_starts[is_rare], counts)
        posting_rows, columns = (axis.repeat(counts) for axis in is_rare.nonzero())
        keys = offsets[posting_rows] + self._holders[postings]
        postings = postings[is_candidate[keys]]
        columns = columns[is_candidate[keys]]
        pairs = candidates.searchsorted(keys[is_candidate[keys]])
        max_shared = (has_postings & ~is_rare).sum(axis=1)[rows] + np.bincount(
            pairs, minlength=len(candidates)
        )
        can_match = max_shared >= self._rule.similarity * self._rule.min_shingles

        rows = rows[can_match]
        sources = sources[can_match]
        postings = postings[can_match[pairs]]
        cells = self._rows[queries[rows]]
        cells += self._seats[sources, None]
        positions = self._table.take(cells)
        rare_cells = counts_to_offsets(can_match)[pairs] * positions.shape[1] + columns
        rare_positions = (
            self._places[postings] - self._theirs.tokens.bounds[self._holders[postings]]
        )
        positions.put(rare_cells[can_match[pairs]], rare_positions)
        return rows, sources, positions


def _has_qualifying_span(
    gains: np.ndarray,
    penalties: np.ndarray | float,
    is_shared: np.ndarray,
    is_target: np.ndarray,
    rule: PassageRule,
    needed: float = 0.0,
) -> np.ndarray:
    """Flag rows with a span whose total `gains`, minus the increase in `penalties` across it, reach `needed`.

    The span must have the minimum passage length, start and end with a shared shingle, and contain a shared shingle
    flagged in `is_target`.
    """
    prefix_sums = gains.cumsum(axis=-1) - penalties
    positions = np.arange(is_target.shape[-1])
    prefix_min = np.minimum.accumulate(
        np.where(is_shared, prefix_sums - gains, np.inf), axis=-1
    )
    last_target = np.maximum.accumulate(
        np.where(is_shared & is_target, positions, -1), axis=-1
    )
    latest_start = np.minimum(last_target, positions - rule.min_shingles + 1)
    best_scores = prefix_sums - np.take_along_axis(
        prefix_min, np.maximum(latest_start, 0), axis=-1
    )
    return (is_shared & (latest_start >= 0) & (best_scores > needed - 1e-6)).any(
        axis=-1
    )


def _similar_spans(
    query_words: np.ndarray, source_words: np.ndarray, rule: PassageRule
) -> list[tuple[int, int, float]]:
    """Return the spans of `query_words` that are similar enough to a span of `source_words`, with their similarity.

    A span starts and ends with a shared shingle. It is repeatedly split at its widest gap while it is below the
    similarity threshold. Ties go to the middle gap, so that a long text with edits throughout is bisected rather
    than shortened one edit at a time. A matching span is returned in parts, of any length, where it has a run of
    new words longer than a shingle.
    """
    query_shingles = _hash_spans(query_words, rule.width)
    source_shingles = _hash_spans(source_words, rule.width)
    order = np.argsort(source_shingles, kind="stable")
    source_positions = order[
        np.minimum(
            np.searchsorted(source_shingles, query_shingles, sorter=order),
            len(order) - 1,
        )
    ]
    spans = []
    was_run_split = False
    pending = [np.flatnonzero(source_shingles[source_positions] == query_shingles)]
    while pending:
        shared = pending.pop()
        if (
            len(shared) < rule.similarity * rule.min_shingles
            or shared[-1] - shared[0] + 1 < rule.min_shingles
        ):
            continue
        matched = source_positions[shared]
        score = _jaccard(
            query_shingles[shared[0] : shared[-1] + 1],
            source_shingles[matched.min() : matched.max() + 1],
        )
        if score >= rule.similarity:
            parts = np.split(
                shared, np.flatnonzero(np.diff(shared) > 2 * rule.width) + 1
            )
            spans += [
                (int(part[0]), int(part[-1]) + rule.width, score) for part in parts
            ]
            continue
        gaps = np.maximum(np.diff(shared), np.abs(np.diff(matched)))
        widest_gaps = np.flatnonzero(gaps == gaps.max())
        split_point = widest_gaps[len(widest_gaps) // 2] + 1
        was_run_split |= bool(shared[split_point] == shared[split_point - 1] + 1)
        pending += [shared[:split_point], shared[split_point:]]
    if was_run_split:
        # A shingle that occurs twice in the source may have caused a split inside an exact match.
        spans += [
            (start, stop - 1 + rule.min_words, 1.0)
            for start, stop in _runs(_is_verbatim(query_words, source_words, rule))
        ]
    return spans


def _is_verbatim(
    query_words: np.ndarray, source_words: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Flag the starts of minimum-length passages in `query_words` that have an exact match in `source_words`."""
    query_hashes = _hash_spans(query_words, rule.min_words)
    source_hashes = np.sort(_hash_spans(source_words, rule.min_words))
    return (
        source_hashes.take(np.searchsorted(source_hashes, query_hashes), mode="clip")
        == query_hashes
    )


def _jaccard(ours: np.ndarray, theirs: np.ndarray) -> float:
    if np.array_equal(ours, theirs):
        return 1.0
    ours = set(ours.tolist())
    theirs = set(theirs.tolist())
    intersection_size = len(ours & theirs)
    return intersection_size / (len(ours) + len(theirs) - intersection_size)


def _find_unresolved_spans(
    words: np.ndarray,
    passages: list[tuple],
    exact_ranges: list[tuple],
    unanimous: list[dict],
    rule: PassageRule,
) -> list[tuple]:
    """Hash unanimous spans with no exact match yet. Removed spans are included, as later documents may copy them."""
    is_unresolved, is_covered = np.zeros((2, len(words)), bool)
    for span in unanimous:
        is_unresolved[span["start"] : span["stop"]] = True
    for start, stop in exact_ranges:
        is_unresolved[start:stop] = False
    for start, stop, *_ in passages:
        is_covered[start : max(stop - rule.min_words + 1, 0)] = True
    starts = np.flatnonzero(is_unresolved)
    if not len(starts):
        return []
    hashes = RollingHash(mix64(words)).at(starts, rule.min_words).view(np.int64)
    return list(zip(starts.tolist(), hashes.tolist(), is_covered[starts].tolist()))


def _find_remaining_exact_matches(
    comparisons: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find unresolved spans that have an exact match in an earlier document.

    The earlier copy was compared with the same non-matching sources, so it is also among the unresolved spans.
    """
    spans = comparisons.select("doc_id", inline("unsettled"))
    id_ranges = spans.groupBy("hash").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    shared_spans = lookup_join(
        spans, id_ranges.where(col("source_id") < col("last_id")), "hash", "inner"
    )
    duplicates = shared_spans.where((col("source_id") < col("doc_id")) & ~col("is_cut"))
    return duplicates.select(
        "doc_id", "start", col("start") + rule.min_words, "source_id", lit(1.0)
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the texts with the given word spans removed, and the number of words removed from each."""
    words = Words.between_spaces(texts.fill_null(""))
    utf8, offsets = words.utf8, words.bounds
    doc_indices = pc.list_parent_indices(spans).to_numpy()
    starts, stops = (
        offsets[doc_indices] + field.to_numpy() for field in spans.flatten().flatten()
    )
    # A removed span ends at the start of the next word, or at the space that `Utf8` appends to the text.
    byte_stops = np.minimum(
        np.append(words.starts, len(utf8.data))[stops], utf8.bounds[doc_indices + 1] - 1
    )
    remaining = Lists(utf8.data, utf8.bounds).where(
        count_interval_coverage(words.starts[starts], byte_stops, len(utf8.data)) == 0
    )
    cleaned = pa.array(
        [content[:-1].tobytes().decode() for content in remaining],
        mask=np.asarray(texts.is_null()),
    )
    return (
        cleaned,
        Lists(
            count_interval_coverage(starts, stops, len(words.starts)) > 0, offsets
        ).sums(),
    )
