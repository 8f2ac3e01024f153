import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import passages
from cartlake.llm.passages import (
    PassageRule,
    build_compact_windows,
    find_repeated_passages,
    remove_repeated_passages,
)
from cartlake.llm.words import Lists, counts_to_offsets, mix64
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_words,
    shingle_set,
    with_conflicting_columns,
)


def text(*parts):
    return " ".join(sum(parts, []))


def make_unique_words(prefix, count=40):
    return [f"{prefix}{i}" for i in range(count)]


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 6), max_size=30), min_size=1, max_size=3),
    st.integers(1, 6),
)
def test_each_long_span_maps_to_one_compact_window_with_its_min_hash(
    sequences, min_length
):
    hashes = Lists(
        mix64(np.array(sum(sequences, []), np.int64)),
        counts_to_offsets(list(map(len, sequences))),
    )
    windows = list(zip(*build_compact_windows(hashes, min_length)))
    for doc_start, doc_stop in zip(hashes.bounds, hashes.bounds[1:]):
        for span_start in range(doc_start, doc_stop):
            for span_stop in range(span_start + min_length, doc_stop + 1):
                [node] = [
                    node
                    for start, node, stop in windows
                    if start <= span_start <= node < span_stop <= stop
                ]
                assert hashes.values[node] == hashes.values[span_start:span_stop].min()


def test_window_count_is_bounded_for_single_repeated_word():
    starts, _, _ = build_compact_windows(
        Lists(np.zeros(200_000, np.uint64), np.array([0, 200_000])), 46
    )
    assert len(starts) < 3 * 200_000 / 46


def test_most_min_length_passages_at_threshold_share_enough_signatures():
    rule, candidate_count = PassageRule(), 0
    for seed in range(200):
        words = make_words(seed, 50)
        pair = pa.array([text(words), text(words[:20], ["changed"], words[21:])])
        signatures = passages._compute_windows(pa.array([0, 1]), pair, rule)[
            "signature"
        ]
        candidate_count += len(signatures) - len(set(signatures)) >= rule.agreeing
    assert candidate_count >= 180


def test_removes_only_duplicate_and_near_duplicate_passages(spark):
    passage = make_words("passage", 120)
    short_passage = make_words("short", 49)
    long_passage = make_words("long", 30_000)
    near_duplicate = (
        passage[:40] + ["swapped"] + passage[41:80] + ["inserted"] + passage[80:]
    )
    cases = [
        (
            text(
                make_unique_words("a"), passage, make_unique_words("b"), short_passage
            ),
            None,
            0,
        ),
        (
            f"Ünï\tcode\n\n{text(passage).upper()} \n{text(make_unique_words('c'))}\n",
            f"Ünï\tcode\n\n{text(make_unique_words('c'))}\n",
            120,
        ),
        (
            text(make_unique_words("d"), near_duplicate, make_unique_words("e")),
            text(make_unique_words("d"), make_unique_words("e")),
            121,
        ),
        (text(make_unique_words("f"), short_passage, make_unique_words("g")), None, 0),
        (
            text(passage[10:60], make_unique_words("h")),
            text(make_unique_words("h")),
            50,
        ),
        (
            text(passage[:60], make_unique_words("i", 8), passage[60:]),
            text(make_unique_words("i", 8)) + " ",
            120,
        ),
        (text(make_unique_words("j", 70), make_unique_words("j", 70)), None, 0),
        (text(long_passage), None, 0),
        (text(long_passage), "", 30_000),
        ("la " * 500, None, 0),
        ("la " * 300 + "end", "end", 300),
        *((edge_case, None, 0) for edge_case in EDGE_CASE_TEXTS * 2),
    ]
    rows = [(doc_id, original) for doc_id, (original, _, _) in enumerate(cases)]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, text(passage))]),
        "n_removed_words",
        "start",
    )
    expected = [
        (doc_id, original if cleaned is None else cleaned, count, "mine")
        for doc_id, (original, cleaned, count) in enumerate(cases)
    ]
    result_df = remove_repeated_passages(docs_df).select(
        "doc_id", "text", "n_removed_words", "start"
    )
    assert_rows_equal(result_df, [*expected, (None, text(passage), 0, "mine")])


def test_finds_all_exact_duplicates_when_every_shingle_is_frequent(spark):
    rng = random.Random(0)
    rule = PassageRule(min_words=12, width=3)
    texts = [rng.choices("abcde", k=60) for _ in range(60)]
    for doc_id in range(20, 60, 2):
        pos = rng.randrange(40)
        texts[doc_id][20:20] = texts[rng.randrange(10, doc_id)][
            pos : pos + rng.randint(12, 20)
        ]
    matches = find_repeated_passages(documents(spark, map(text, texts)), rule).collect()

    seen, duplicate_count = set(), 0
    for doc_id, words in enumerate(texts):
        covered = {
            pos
            for row in matches
            if row.doc_id == doc_id
            for pos in range(row.start, row.stop)
        }
        for pos in range(len(words) - 11):
            if tuple(words[pos : pos + 12]) in seen:
                duplicate_count += 1
                assert covered >= set(range(pos, pos + 12))
        seen |= shingle_set(words, 12)
    assert duplicate_count >= 20

    for row in matches:
        shingles, source_words = (
            shingle_set(texts[row.doc_id][row.start : row.stop], 3),
            texts[row.source_id],
        )
        source_spans = (
            shingle_set(source_words[i:j], 3)
            for i in range(len(source_words))
            for j in range(i + 3, len(source_words) + 1)
        )
        assert row.source_id < row.doc_id and row.stop - row.start >= 12
        assert any(
            len(shingles & source_shingles) >= 0.8 * len(shingles | source_shingles)
            for source_shingles in source_spans
        )


def test_bisects_long_text_with_evenly_spaced_edits(monkeypatch):
    lengths, jaccard = [], passages._jaccard

    def jaccard_spy(left, right):
        lengths.append(len(left))
        return jaccard(left, right)

    monkeypatch.setattr(passages, "_jaccard", jaccard_spy)
    original = np.arange(1, 20_001, dtype=np.int32)
    is_edited = (original % 20 == 0) & ((original <= 7_000) | (original > 7_100))
    spans = passages._similar_spans(
        np.where(is_edited, -original, original), original, PassageRule()
    )
    assert any(start <= 7_000 and stop >= 7_119 for start, stop, _ in spans)
    assert sum(lengths) < 15 * len(original)


def replace_words(words, *positions):
    return [f"{word}x" if pos in positions else word for pos, word in enumerate(words)]


def get_removed_words(spark, texts):
    removed_positions = [set() for _ in texts]
    for row in find_repeated_passages(documents(spark, map(text, texts))).collect():
        removed_positions[row.doc_id] |= set(range(row.start, row.stop))
    return removed_positions


@pytest.mark.parametrize("tile", [4096, 3], ids=["one_tile", "several_tiles"])
def test_matches_passage_to_any_similar_earlier_version(spark, monkeypatch, tile):
    monkeypatch.setattr(passages, "_TILE_EXCERPTS", tile)
    rng, texts = random.Random(0), []
    for chain in range(40):
        original = make_unique_words(f"chain{chain}w", 60)
        texts += [
            original,
            replace_words(original, 20),
            replace_words(original, 20, 40),
        ]
    for cluster in range(10):
        versions = [make_unique_words(f"family{cluster}w", 60)]
        for _ in range(15):
            versions.append(replace_words(rng.choice(versions), rng.randrange(5, 55)))
        texts += versions

    shingle_sets = [shingle_set(words, 5) for words in texts]
    removed = get_removed_words(spark, texts)
    duplicate_ids = [
        doc_id
        for doc_id, shingles in enumerate(shingle_sets)
        if any(
            len(shingles & earlier) >= 0.8 * len(shingles | earlier)
            for earlier in shingle_sets[:doc_id]
        )
    ]
    fully_removed_count = sum(len(removed[doc_id]) == 60 for doc_id in duplicate_ids)
    assert len(duplicate_ids) == 230 and fully_removed_count >= 0.94 * len(
        duplicate_ids
    )
    assert not any(
        removed[doc_id] for doc_id in range(len(texts)) if doc_id not in duplicate_ids
    )


def test_removes_short_spans_around_long_edit_if_combined_span_meets_threshold(spark):
    texts, expected = [], []
    for offset in range(10):
        for n_inserted, n_deleted, is_similar in [
            (6, 0, True),
            (6, 6, True),
            (12, 0, True),
            (30, 0, False),
        ]:
            prefix = f"case{len(texts)}"
            left, right = make_unique_words(f"{prefix}left", 48), make_unique_words(
                f"{prefix}right", 48
            )
            texts.append(left + make_unique_words(f"{prefix}old", n_deleted) + right)
            texts.append(
                make_unique_words(f"{prefix}lead", offset)
                + left
                + make_unique_words(f"{prefix}new", n_inserted)
                + right
            )
            expected += [
                set(),
                {
                    pos
                    for pos, word in enumerate(texts[-1])
                    if is_similar and word in left + right
                },
            ]
    assert get_removed_words(spark, texts) == expected


def test_exact_hashes_alone_find_excerpt_of_near_duplicate(spark, monkeypatch):
    empty_df = spark.createDataFrame(
        [], "doc_id long, start int, stop int, source_id long, similarity double"
    )
    monkeypatch.setattr(passages, "_from_other_holders", lambda *_: empty_df)
    texts = []
    for i in range(60):
        original = make_unique_words(f"text{i}w", 200)
        texts += [
            original,
            replace_words(original, 90, 110),
            replace_words(original, 90, 110)[73:128],
        ]
    assert (
        sum(len(removed) == 55 for removed in get_removed_words(spark, texts)[2::3])
        == 60
    )


def apply_random_edits(rng, words, vocab_size):
    words = list(words)
    for _ in range(rng.randrange(5)):
        pos = rng.randrange(len(words))
        source_pos = rng.randrange(len(words))
        replacement = rng.choice(
            [
                [rng.randrange(vocab_size)],
                words[source_pos : source_pos + rng.randrange(12)],
            ]
        )
        words[pos : pos + rng.randrange(3)] = replacement
    return words


@pytest.mark.parametrize(
    "rule", [PassageRule(), PassageRule(min_words=12, width=3, similarity=0.7)]
)
def test_batched_and_per_pair_matching_return_same_spans(monkeypatch, rule):
    rng, pairs = random.Random(0), []
    for vocab_size in [2, 4, 30, 10_000] * 150:
        words = rng.choices(range(vocab_size), k=rng.randrange(60, 200))
        pairs.append([apply_random_edits(rng, words, vocab_size) for _ in range(2)])
    sides = [
        Lists(
            np.concatenate(side).astype(np.int32),
            counts_to_offsets(list(map(len, side))),
        )
        for side in zip(*pairs)
    ]
    batched = passages._match_span_pairs(*sides, rule)
    monkeypatch.setattr(passages, "_LONG_REQUEST", 0)
    assert batched == passages._match_span_pairs(*sides, rule)
    assert 300 < sum(map(bool, batched[0]))


def test_source_search_avoids_pairwise_comparison_of_versions(monkeypatch):
    rng, rule = random.Random(0), PassageRule()
    versions = [apply_random_edits(rng, range(60), 10**6) for _ in range(150)]
    word_arrays = [np.array(words, np.int32) for words in versions]
    expected = {
        (doc_id, pos)
        for doc_id, words in enumerate(word_arrays)
        for earlier in word_arrays[:doc_id]
        for start, stop, _ in passages._similar_spans(words, earlier, rule)
        for pos in range(start, stop)
    }

    monkeypatch.delattr(passages, "_similar_spans")
    full_span = {"start": 0, "first": 0, "last": 100}
    queries = [
        {"doc_id": doc_id, **full_span, "words": words, "cuts": [0, 0]}
        for doc_id, words in enumerate(versions)
    ]
    sources = [
        {"doc_id": doc_id, "words": words} for doc_id, words in enumerate(versions)
    ]
    query_groups, source_groups = (
        pa.ListArray.from_arrays(
            offsets, pa.RecordBatch.from_pylist(rows * 2).to_struct_array()
        )
        for offsets, rows in [
            ([0, 150, 150, 300], queries),
            ([0, 150, 300, 300], sources),
        ]
    )
    matches = passages._SourceSearch(query_groups, source_groups, rule).passages()
    assert (
        expected
        and {
            (doc_id, pos)
            for doc_id, start, stop, *_ in matches
            for pos in range(start, stop)
        }
        == expected
    )
    for one_sided in (slice(1, 2), slice(2, 3)):
        assert not list(
            passages._SourceSearch(
                query_groups[one_sided], source_groups[one_sided], rule
            ).passages()
        )
