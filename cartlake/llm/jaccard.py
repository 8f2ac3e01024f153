"""Exact Jaccard self-join of word n-gram sets using vertical partitioning (based on Rong et al., 2017).

N-grams are ordered by hash, and that global order is partitioned into fragments. A document's n-grams within one
fragment form a segment. The overlap of two documents is computed per fragment and summed per pair.

Fragments also drive candidate generation. Two similar sets differ in few n-grams, so with more fragments than
differences, some of their segments are identical. Documents that share such a segment form a candidate bucket whose
most central document is the leader. Each member is compared with its closest leader, then with any leaders it is not
yet connected to, and only if that fails with the rest of the bucket. A cluster of near duplicates therefore costs
about one comparison per member. Buckets with many unmatched members are first pruned by the `crowds` module.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from cartlake.llm.batches import Columns, map_batches, map_groups, sanitize_text
from cartlake.llm.corpus import (
    KeyFilter,
    deduplicate_by_doc_id,
    split_by_bloom_filter,
    exclude_stored_keys,
)
from cartlake.llm.crowds import prune_skewed_buckets
from cartlake.llm.words import (
    Lists,
    Words,
    counts_to_offsets,
    mix64,
    concat_ranges,
    hash_shingles,
)
from cartlake.operators.graph import connected_components
from cartlake.operators.joins import lookup_join
from cartlake.workspace import Store, pin_as_table, scratch_tables

# Overlaps are counted in 2 ** 3 fragments.
_COUNTING_LEVEL = 3
# A signature's low bits store its level: it identifies a segment in the partitioning into 2 ** level fragments.
_LEVEL_MASK = 31
_MIN_LEVEL = 3
# Emit one spare signature per this many fragments, so an equal number of the most frequent ones can be dropped.
_FRAGMENTS_PER_SPARE = 8
_PARITY_BITS_PER_FRAGMENT = 32
_BLOCK_DOCUMENTS = 256


@dataclass(frozen=True)
class Similarity:
    """Documents match if the Jaccard similarity of their `width`-word shingle sets is at least `threshold`.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words becomes a single
    shingle. A text that is null or has no words has an empty set and never matches.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"{self} needs a width of 1 or more, and a threshold above 0 and up to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def sets(self, texts: pa.Array) -> Lists:
        """Return the distinct shingle hashes of each text."""
        words = Words.between_spaces(pc.ascii_lower(texts)).hashes()
        return hash_shingles(words, self.width, short_as_one=True).distinct()

    def allows(
        self, diff_size: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether two sets match, given the size of their symmetric difference and the sum of their sizes."""
        numerator, denominator = self.ratio
        return diff_size * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def most_differing(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between each set and any matching set."""
        numerator, denominator = self.ratio
        return sizes * (denominator - numerator) // numerator

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the size of the smallest set that each set can match."""
        numerator, denominator = self.ratio
        return -(-sizes * numerator // denominator)

    def level(self, sizes: np.ndarray) -> np.ndarray:
        """Return the partitioning level at which a pair is found, given the size of its smaller set.

        At this level, at least a quarter of the fragments are identical for a matching pair.
        """
        min_fragments = (self.most_differing(sizes) + 1) * 4 / 3
        return np.maximum(np.ceil(np.log2(min_fragments)).astype(np.int64), _MIN_LEVEL)


def find_similarity_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the smallest id in its connected component.

    An unmatched document is its own component, and no match is missed. `copy_of` is the smallest id with an identical
    shingle set. Rows with a null id and columns other than `doc_id` and `text` are ignored. For duplicate ids, the
    text that sorts last is used. Empty input gives an empty result.
    """
    with scratch_tables(documents.sparkSession) as store:
        join = _SimilarityJoin(documents, similarity, store)
        clusters = connected_components(join.ties_to_leaders()).toDF("a", "b")
        extra_matches = join.verified(
            join.other_pairs(
                store(_with_known_links(join.circles, clusters)), every_pair=False
            )
        )
        edges = clusters.union(extra_matches.select("a", "b"))
        components = connected_components(edges).select(
            col("node").alias("copy_of"), "component"
        )
        joined_df = lookup_join(join.members, components, "copy_of")
        component_id = coalesce("component", "copy_of").alias("component_id")
        return pin_as_table(
            joined_df.select("doc_id", "n_shingles", component_id, "copy_of")
        )


def find_similar_pairs(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets, and a mapping from each `doc_id` to its canonical id, `copy_of`.

    Each pair has `a` < `b`, `overlap` and `jaccard`. Exact duplicates are not expanded, but near duplicates of a text
    are listed pairwise; `find_similarity_groups` avoids enumerating them. Edge cases are handled as in that function.
    """
    with scratch_tables(documents.sparkSession) as store:
        join = _SimilarityJoin(documents, similarity, store)
        unlinked_members = join.circles.selectExpr(
            "leader", "doc_id", "true AS is_seeker", "doc_id AS tied_to"
        )
        pairs = join.leader_pairs().union(
            join.other_pairs(unlinked_members, every_pair=True)
        )
        ordered_pairs = pairs.withColumns(
            {"a": least("a", "b"), "b": greatest("a", "b")}
        ).distinct()
        return pin_as_table(join.verified(ordered_pairs)), pin_as_table(join.members)


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each similarity group, preserving all columns.

    Rows are deduplicated by id. Rows with a null id or no words belong to no group and are retained.
    """
    groups = find_similarity_groups(documents, similarity)
    duplicate_ids = groups.where(col("component_id") != col("doc_id")).select("doc_id")
    return exclude_stored_keys(
        deduplicate_by_doc_id(documents), col("doc_id"), duplicate_ids
    ).union(documents.where(isnull("doc_id")))


class _SimilarityJoin:
    """Materialized stages of a similarity join. The texts are scanned three times and never shuffled."""

    def __init__(
        self, documents: DataFrame, similarity: Similarity, store: Store
    ) -> None:
        self._similarity, self._store = similarity, store
        self._texts = deduplicate_by_doc_id(
            documents.select(col("doc_id").cast("long"), "text")
        ).select("doc_id", sanitize_text())
        shared_signatures = store(self._shared_signatures())
        summaries = store(
            self._summaries(KeyFilter.of(shared_signatures.select("signature")))
        )
        self.members = store(_with_canonical_id(summaries))
        """`doc_id`, `n_shingles` and `copy_of` for all documents."""
        canonical_ids = self.members.where(col("doc_id") == col("copy_of")).select(
            "doc_id"
        )
        distinct_sets = summaries.where(size("signatures") > 0).join(
            canonical_ids, "doc_id", "left_semi"
        )
        self.circles = store(
            _build_candidate_buckets(
                store(_select_rarest_signatures(distinct_sets, shared_signatures))
            )
        )
        """`leader`, `doc_id` and `is_closest`. Two matching sets share a bucket, or one is the other's leader."""
        candidate_ids = self.circles.select(
            explode(array("leader", "doc_id")).alias("doc_id")
        )
        self._sets = store(self._cut_sets(KeyFilter.of(candidate_ids)))

    def leader_pairs(self, where: str = "true") -> DataFrame:
        """Pair each bucket member `a` with its leader `b`."""
        return self.circles.where(where).select(
            col("doc_id").alias("a"), col("leader").alias("b")
        )

    def ties_to_leaders(self) -> DataFrame:
        """Return the `leader_pairs` that match directly or whose documents both match the same closest leader."""
        closest_matches = self._store(
            self.verified(self.leader_pairs("is_closest")).select("a", "b")
        )
        remaining = self.leader_pairs("NOT is_closest")
        for side in ("a", "b"):
            remaining = lookup_join(
                remaining, closest_matches.toDF(side, f"leader_{side}"), side
            )
        is_connected = (col("leader_a") == col("leader_b")).eqNullSafe(True)
        remaining = self._store(
            remaining.select("a", "b", is_connected.alias("is_tied"))
        )
        connected, unverified = (
            remaining.where(col("is_tied") == flag).select("a", "b")
            for flag in (True, False)
        )
        return self._store(
            closest_matches.union(connected).union(
                self.verified(unverified).select("a", "b")
            )
        )

    def other_pairs(self, buckets: DataFrame, *, every_pair: bool) -> DataFrame:
        """Return candidate pairs (`a`, `b`) of bucket members that are not already connected.

        Returns all candidates if `every_pair` is set, otherwise enough to connect the members. Probe documents
        (`is_seeker`) and members are hashed into blocks, and each task filters one probe block against one member block.
        """
        similarity = self._similarity
        buckets, representative_pairs = prune_skewed_buckets(
            buckets,
            self._sets,
            similarity.ratio,
            _BLOCK_DOCUMENTS,
            self._store,
            every_pair=every_pair,
        )
        probe_count = count_if("is_seeker")
        blocks = buckets.groupBy("leader").agg(
            ceil(probe_count / _BLOCK_DOCUMENTS).alias("rows"),
            ceil(count("*") / _BLOCK_DOCUMENTS).alias("columns"),
            ((probe_count > 0) & (F.min("tied_to") < F.max("tied_to"))).alias(
                "is_open"
            ),
        )
        members = lookup_join(buckets, blocks.where("is_open"), "leader", "inner")
        members = members.join(self._sets.select("doc_id", "size", "parity"), "doc_id")

        own_row, own_column = (
            pmod(xxhash64("doc_id"), col(axis)) for axis in ("rows", "columns")
        )
        row_tiles = transform(
            sequence(lit(0), col("columns") - 1), lambda column: array(own_row, column)
        )
        column_tiles = transform(
            sequence(lit(0), col("rows") - 1), lambda row: array(row, own_column)
        )
        tile = explode(
            when(col("is_seeker"), array_union(row_tiles, column_tiles)).otherwise(
                column_tiles
            )
        )
        in_own_row = col("tile")[0] == own_row
        in_own_column = col("tile")[1] == own_column
        role_flags = {"asks": col("is_seeker") & in_own_row, "answers": in_own_column}
        tiles = (
            members.withColumn("tile", tile)
            .withColumns(role_flags)
            .drop("rows", "columns", "is_open")
        )
        candidates = map_groups(
            tiles,
            ["leader", "tile"],
            lambda rows: _filter_candidate_pairs(rows, similarity),
            "a long, b long",
        )
        return candidates.union(representative_pairs).distinct()

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Filter distinct pairs (`a`, `b`) to matches, adding `overlap` (summed over fragments) and `jaccard`."""
        pairs = self._store(pairs)
        if pairs.isEmpty():
            return pairs.withColumns(
                {"overlap": lit(0).cast("long"), "jaccard": lit(0.0)}
            )

        def explode_segments(side: str) -> DataFrame:
            candidate_sets, _ = split_by_bloom_filter(
                self._sets, col("doc_id"), pairs.select(side)
            )
            return candidate_sets.select(
                col("doc_id").alias(side),
                col("size").alias(f"size_{side}"),
                posexplode("segments").alias("fragment", f"segment_{side}"),
            )

        joined_df = lookup_join(
            lookup_join(pairs, explode_segments("a"), "a", "inner"),
            explode_segments("b"),
            ["b", "fragment"],
            "inner",
        )
        partial_overlap = size(array_intersect("segment_a", "segment_b"))
        total_size = col("sizes")
        overlap = col("overlap")
        by_pair = joined_df.groupBy(
            "a", "b", (col("size_a") + col("size_b")).alias("sizes")
        )
        matches = by_pair.agg(F.sum(partial_overlap).alias("overlap"))
        matches = matches.where(
            self._similarity.allows(total_size - 2 * overlap, total_size)
        )
        return matches.select(
            "a", "b", "overlap", (overlap / (total_size - overlap)).alias("jaccard")
        )

    def _shared_signatures(self) -> DataFrame:
        similarity = self._similarity

        def extract_signatures(texts: pa.Array) -> Columns:
            return {
                "signature": _compute_signatures(
                    similarity.sets(texts), similarity
                ).values.view(np.int64)
            }

        signatures = map_batches(
            self._texts.drop("doc_id"), extract_signatures, "signature long"
        )
        return (
            signatures.groupBy("signature")
            .agg(count("*").alias("frequency"))
            .where(col("frequency") > 1)
        )

    def _summaries(self, signature_filter: KeyFilter) -> DataFrame:
        similarity = self._similarity

        def summarize(ids: pa.Array, texts: pa.Array) -> Columns:
            sets = similarity.sets(texts)
            signatures = _compute_signatures(sets, similarity)
            return {
                "doc_id": ids,
                "n_shingles": sets.counts,
                "sum": sets.sums().view(np.int64),
                "mixed_sum": Lists(mix64(sets.values), sets.bounds)
                .sums()
                .view(np.int64),
                "n_signatures": signatures.counts,
                "signatures": signatures.where(
                    signature_filter.passes(signatures.values)
                ).to_arrow(),
            }

        schema = "doc_id long, n_shingles long, sum long, mixed_sum long, n_signatures long, signatures array<long>"
        return map_batches(self._texts, summarize, schema)

    def _cut_sets(self, doc_id_filter: KeyFilter) -> DataFrame:
        similarity = self._similarity

        def build_segments(ids: pa.Array, texts: pa.Array) -> Columns:
            is_candidate = doc_id_filter.passes(ids.to_numpy())
            sets = similarity.sets(texts.filter(is_candidate))
            return {
                "doc_id": ids.filter(is_candidate),
                "size": sets.counts,
                "segments": _split_into_segments(sets),
                "parity": _build_parity_bitmaps(
                    sets, similarity.level(sets.counts)
                ).to_arrow(),
            }

        return map_batches(
            self._texts,
            build_segments,
            "doc_id long, size long, segments array<array<long>>, parity array<long>",
        )


def _with_canonical_id(summaries: DataFrame) -> DataFrame:
    digest_cols = ["sum", "mixed_sum"]
    digest_groups = (
        summaries.where(col("n_shingles") > 0)
        .groupBy(*digest_cols)
        .agg(F.min("doc_id").alias("first"), count("*"))
    )
    joined_df = lookup_join(
        summaries, digest_groups.where(col("count(1)") > 1), digest_cols
    )
    return joined_df.select(
        "doc_id", "n_shingles", coalesce("first", "doc_id").alias("copy_of")
    )


def _select_rarest_signatures(
    summaries: DataFrame, shared_signatures: DataFrame
) -> DataFrame:
    """Return each document's shared signatures, excluding the most frequent, with its centrality score (`central`).

    Matching sets share more signatures than there are spares, so both retain their rarest common signature.
    Documents that only share boilerplate are left with no signatures in common.
    """
    postings = summaries.select(
        "doc_id", "n_signatures", explode("signatures").alias("signature")
    )
    level = col("signature").bitwiseAND(_LEVEL_MASK)
    frequency_window = Window.partitionBy("doc_id", level).orderBy(
        desc("frequency"), "signature"
    )
    ranked = lookup_join(postings, shared_signatures, "signature", "inner").withColumn(
        "central",
        F.sum("frequency").over(Window.partitionBy("doc_id")) / col("n_signatures"),
    )
    ranked = ranked.withColumn("rank", row_number().over(frequency_window))
    return ranked.where(col("rank") * _FRAGMENTS_PER_SPARE > F.pow(2, level)).select(
        "signature", "doc_id", "central"
    )


def _build_candidate_buckets(postings: DataFrame) -> DataFrame:
    leader = F.min(struct(-col("central"), "doc_id"))["doc_id"].alias("leader")
    leaders = (
        postings.groupBy("signature")
        .agg(leader, count("*").alias("members"))
        .where(col("members") > 1)
    )
    members = lookup_join(postings, leaders, "signature", "inner").where(
        col("doc_id") != col("leader")
    )
    shared_count_window = Window.partitionBy("doc_id").orderBy(desc("count"), "leader")
    is_closest = (row_number().over(shared_count_window) == 1).alias("is_closest")
    return (
        members.groupBy("leader", "doc_id")
        .count()
        .select("leader", "doc_id", is_closest)
    )


def _with_known_links(buckets: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add each member's cluster id (`tied_to`), and flag those outside the bucket's largest cluster as `is_seeker`."""
    members = lookup_join(
        buckets.select("leader", "doc_id"), clusters.toDF("doc_id", "tied_to"), "doc_id"
    )
    members = members.withColumn("tied_to", coalesce("tied_to", "doc_id"))
    cluster_sizes = members.groupBy("leader", "tied_to").count()
    largest = cluster_sizes.groupBy("leader").agg(
        F.max(struct("count", "tied_to"))["tied_to"].alias("largest")
    )
    is_probe = (col("tied_to") != col("largest")).alias("is_seeker")
    return lookup_join(members, largest, "leader", "inner").select(
        "leader", "doc_id", is_probe, "tied_to"
    )


def _assign_fragment_ids(
    sets: Lists, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Partition each set at its own level, returning each shingle's global segment id and each set's segment offsets."""
    offsets = counts_to_offsets(1 << levels)
    fragment_ids = sets.values >> np.repeat(
        (64 - levels).astype(np.uint64), sets.counts
    )
    return np.repeat(offsets[:-1], sets.counts) + fragment_ids.view(np.int64), offsets


def _compute_signatures(sets: Lists, similarity: Similarity) -> Lists:
    """Compute each set's signatures at every partitioning level where it could match another set."""
    min_levels = similarity.level(similarity.smallest_partner(sets.counts))
    max_levels = similarity.level(sets.counts)
    values, set_idx = [], []
    for step in range(int((max_levels - min_levels).max(initial=0)) + 1):
        selected = np.flatnonzero((max_levels - step >= min_levels) & (sets.counts > 0))
        signatures = _hash_largest_segments(
            sets.take(selected), max_levels[selected] - step, similarity
        )
        values.append(signatures.values)
        set_idx.append(selected[signatures.owners])
    set_idx = np.concatenate(set_idx)
    ordered_values = np.concatenate(values)[np.argsort(set_idx, kind="stable")]
    return Lists(
        ordered_values, counts_to_offsets(np.bincount(set_idx, minlength=len(sets)))
    )


def _hash_largest_segments(
    sets: Lists, levels: np.ndarray, similarity: Similarity
) -> Lists:
    """Hash each set's largest segments: one more than can differ from a matching set, plus the spares.

    This is a prefix filter. Every set ranks its segments by size and then by fragment, so a pair's identical segments
    have the same order in both sets, and the first of them fall within both prefixes.
    """
    segment_ids, offsets = _assign_fragment_ids(sets, levels)
    n_fragments = np.diff(offsets)
    sums = np.zeros(offsets[-1], np.uint64)
    np.add.at(sums, segment_ids, sets.values)
    size_sort_key = 255 - np.minimum(np.bincount(segment_ids, minlength=len(sums)), 255)
    ranked = (
        np.sort(
            (Lists(sums, offsets).owners << 8 | size_sort_key) << 32
            | np.arange(len(sums))
        )
        & 0xFFFFFFFF
    )

    prefix_lengths = np.minimum(
        similarity.most_differing(sets.counts) + 1, n_fragments * 3 // 4
    )
    counts = prefix_lengths + n_fragments // _FRAGMENTS_PER_SPARE
    selected = ranked[concat_ranges(offsets[:-1], counts)]
    hashes = mix64(sums[selected] + mix64(selected - np.repeat(offsets[:-1], counts)))
    return Lists(
        hashes & ~np.uint64(_LEVEL_MASK) | np.repeat(levels, counts).astype(np.uint64),
        counts_to_offsets(counts),
    )


def _split_into_segments(sets: Lists) -> pa.ListArray:
    segment_ids, offsets = _assign_fragment_ids(
        sets, np.full(len(sets), _COUNTING_LEVEL)
    )
    segments = Lists(
        sets.values[np.argsort(segment_ids)],
        counts_to_offsets(np.bincount(segment_ids, minlength=offsets[-1])),
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), segments.to_arrow())


def _build_parity_bitmaps(sets: Lists, levels: np.ndarray) -> Lists:
    """Build a bitmap for each set in which every shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    widths = _PARITY_BITS_PER_FRAGMENT << levels
    offsets = counts_to_offsets(widths)
    bit_idx = np.repeat(offsets[:-1], sets.counts) + (
        sets.values.view(np.int64) & np.repeat(widths - 1, sets.counts)
    )
    words = np.zeros(offsets[-1] // 64, np.uint64)
    np.bitwise_xor.at(
        words, bit_idx // 64, np.uint64(1) << (bit_idx % 64).astype(np.uint64)
    )
    return Lists(words, offsets // 64)


def _filter_candidate_pairs(tile: pa.Table, similarity: Similarity) -> Columns:
    """Return the pairs in a tile that pass the size and bitmap filters."""
    ids, sizes, cluster_ids, is_probe, is_query, is_target = (
        tile[name].to_numpy()
        for name in ("doc_id", "size", "tied_to", "is_seeker", "asks", "answers")
    )
    bitmaps = Lists.from_arrow(tile["parity"].combine_chunks())
    width = bitmaps.counts.min()
    folded = np.array(
        [np.bitwise_xor.reduce(bits.reshape(-1, width)) for bits in bitmaps]
    ).view(np.uint64)
    pairs = {"a": [], "b": []}
    for query in np.flatnonzero(is_query):
        # A pair of probes appears twice, once in each direction, so keep only one ordering.
        targets = np.flatnonzero(
            is_target
            & (cluster_ids != cluster_ids[query])
            & ~(is_probe & (ids > ids[query]))
        )
        hamming_distance = np.bitwise_count(folded[targets] ^ folded[query]).sum(
            axis=1, dtype=np.int64
        )
        min_diff_size = np.maximum(
            hamming_distance, np.abs(sizes[targets] - sizes[query])
        )
        candidate_ids = ids[
            targets[similarity.allows(min_diff_size, sizes[targets] + sizes[query])]
        ].tolist()
        pairs["a"] += [int(ids[query])] * len(candidate_ids)
        pairs["b"] += candidate_ids
    return pairs
