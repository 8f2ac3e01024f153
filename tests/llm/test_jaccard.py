import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from cartlake.llm import jaccard
from cartlake.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_words,
    shingle_set,
    split_words,
    with_conflicting_columns,
)


def make_near_duplicate_texts():
    """Generate near duplicates above and below each threshold, edit chains, prefixes and shared boilerplate."""
    texts = []
    for cluster_id, length in enumerate([6, 12, 30, 60, 110, 230, 900]):
        words = make_words(cluster_id, length)
        texts += [
            apply_random_edits(words, f"{cluster_id}.{i}", i % 4 * (1 + length // 200))
            for i in range(14)
        ]
        texts += [words[: length * twentieths // 20] for twentieths in range(15, 20)]
        for step in range(5):
            words = apply_random_edits(words, f"{cluster_id}/{step}", 1 + length // 100)
            texts.append(words)
    texts += [
        make_words("footer", 40) + make_words(f"own {n_words}", n_words)
        for n_words in range(20)
    ]
    return (
        [" ".join(words) for words in reversed(texts)]
        + EDGE_CASE_TEXTS * 2
        + ["two\nwords", "É", "é"]
    )


def make_templated_pages():
    """Generate pages that all differ from their template: by 1-2 edits, a filled slot or text a few pages share."""
    rng, texts = random.Random(0), []
    for page_index in range(90):
        words = [f"form{i}" for i in range(80)]
        for i in rng.sample([0, 9, 10, 30, 31, 33, 55, 79], rng.randint(1, 2)):
            words[i] = f"own{page_index}"
        texts.append(words + [f"tail{page_index}"] * rng.randrange(3))
    for page_index in range(90):
        words = [f"page{i}" for i in range(70)]
        words[35] = rng.choice("abc")
        shared_words = make_words(rng.randrange(25), 30)[: rng.randint(2, 30)]
        texts.append(
            words + shared_words + make_words(f"own {page_index}", rng.randrange(8))
        )
    return list(map(" ".join, texts))


def brute_force_similar_pairs(texts, similarity):
    sets = [shingle_set(split_words(text), similarity.width) for text in texts]
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    threshold = Fraction(str(similarity.threshold))
    similar_pairs = (
        pair for pair in pairs if pair[2] and pair[2] >= threshold * pair[3]
    )
    return sets, [
        (a, b, overlap, overlap / union_size)
        for a, b, overlap, union_size in similar_pairs
    ]


@pytest.mark.parametrize(
    "similarity",
    [Similarity(3, 0.9), Similarity(5, 0.8), Similarity(1, 0.3), Similarity(2, 1.0)],
)
def test_similar_pairs_meet_minimum_signature_overlap(similarity):
    texts = make_near_duplicate_texts()
    signatures = jaccard._compute_signatures(
        similarity.sets(pa.array([text or "" for text in texts])), similarity
    )
    for a, b, *_ in brute_force_similar_pairs(texts, similarity)[1]:
        level_counts = Counter(
            signature % 32
            for signature in set(signatures[a].tolist()) & set(signatures[b].tolist())
        )
        assert any(count > 2**level // 8 for level, count in level_counts.items())


@pytest.mark.parametrize("similarity", [Similarity(3, 0.9), Similarity(5, 0.8)])
def test_similarity_groups_match_brute_force(spark, similarity, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK_DOCUMENTS", 3)
    texts = make_near_duplicate_texts() + make_templated_pages()
    sets, pairs = brute_force_similar_pairs(texts, similarity)
    component_ids = list(range(len(texts)))
    for a, b, *_ in pairs:
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = [low if label == high else label for label in component_ids]
    expected = [
        (i, len(shingles), component_ids[i], sets.index(shingles) if shingles else i)
        for i, shingles in enumerate(sets)
    ]
    assert_rows_equal(
        find_similarity_groups(
            with_conflicting_columns(documents(spark, texts), "size", "leader"),
            similarity,
        ),
        expected,
    )


def test_similar_pairs_match_brute_force_on_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK_DOCUMENTS", 4)
    texts = make_near_duplicate_texts() + make_templated_pages()
    similarity = Similarity(3, 0.9)
    sets, pairs = brute_force_similar_pairs(texts, similarity)
    expected = [
        pair
        for pair in pairs
        if all(sets.index(sets[doc_id]) == doc_id for doc_id in pair[:2])
    ]
    assert any(score == 0.9 for *_, score in expected)
    assert_rows_equal(
        find_similar_pairs(documents(spark, texts), similarity)[0], expected
    )


def test_large_cluster_and_shared_passage_need_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verified = jaccard._SimilarityJoin.verified

    def spy_verified(join, pairs):
        pair_counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(jaccard._SimilarityJoin, "verified", spy_verified)
    near_duplicates = [
        apply_random_edits(make_words("template", 300), seed, 1 + seed % 2)
        for seed in range(1000)
    ]
    shared_passage_texts = [
        make_words("passage", 60) + make_words(seed, 120) for seed in range(1000)
    ]
    groups_df = find_similarity_groups(
        documents(spark, map(" ".join, near_duplicates + shared_passage_texts))
    )
    assert groups_df.select("component_id").distinct().count() == 1001
    assert sum(pair_counts) < 2500


def test_templated_pages_below_threshold_avoid_exhaustive_screening(spark, monkeypatch):
    screened_counts = []
    original_map_groups = jaccard.map_groups

    def spy_map_groups(tiles_df, *args):
        screened_counts.append(tiles_df.count())
        return original_map_groups(tiles_df, *args)

    monkeypatch.setattr(jaccard, "map_groups", spy_map_groups)
    monkeypatch.setattr(jaccard, "_BLOCK_DOCUMENTS", 16)
    page = make_words("page", 100)
    form = make_words("form", 100)
    extended_pages = [page + make_words(seed, 20) for seed in range(1000)]
    filled_forms = [
        [f"own{n}" if i == 5 + n % 10 * 10 else word for i, word in enumerate(form)]
        for n in range(1000)
    ]
    groups_df = find_similarity_groups(
        documents(spark, map(" ".join, extended_pages + filled_forms)),
        Similarity(3, 0.9),
    )
    assert groups_df.select("component_id").distinct().count() == 1010
    assert sum(screened_counts) < 4000


def test_deduplication_keeps_lowest_id_per_group_and_preserves_columns(spark):
    text = " ".join(make_words(1, 100))
    rows = [
        (7, text),
        (3, text.upper()),
        (3, text.upper()),
        (9, f"{text} more"),
        (None, text),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "component_id")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "component_id"),
        [(doc_id, "mine") for doc_id in (3, None, 4, 5)],
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        Similarity(threshold=0)
