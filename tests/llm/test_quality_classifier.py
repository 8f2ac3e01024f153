import numpy as np
import pytest

from cartlake.llm.abuse import fit_abuse_rule
from cartlake.llm.quality_classifier import (
    classify_quality,
    drop_low_quality,
    train_quality_model,
)
from cartlake.llm.weak_labels import fit_label_model
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_words,
    make_prose,
    with_conflicting_columns,
)


def junk(seed):
    """Generate low-quality text using one of four corruption patterns."""
    words = make_words(seed, 80)
    all_caps = "!! ".join(words[:15] * 5).upper()
    keyword_stuffed = " ".join(sorted(words[:6] * 15))
    return [" | ".join(words), "### ".join(words), all_caps, keyword_stuffed][seed % 4]


def clean(seed):
    return make_prose(seed, 30 + seed % 7 * 40, list(SYLLABLES)[seed % 3])


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *map(clean, range(240)),
        *map(junk, range(60)),
        *EDGE_CASE_TEXTS,
        *[clean(0)] * 100,
    ]
    return train_quality_model(documents(spark, texts), sample_texts=200)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    clean_accuracy = np.array([0.98, 0.95, 0.9, 0.7, 0.55])
    junk_accuracy = np.array([0.6, 0.9, 0.8, 0.7, 0.5])
    is_clean = rng.random((50_000, 1)) < 0.75
    is_correct = rng.random((50_000, 5)) < np.where(
        is_clean, clean_accuracy, junk_accuracy
    )
    votes = np.where(is_correct == is_clean, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracy_on_clean == pytest.approx(clean_accuracy, abs=0.02)
    assert label_model.accuracy_on_junk == pytest.approx(junk_accuracy, abs=0.02)
    assert label_model.clean_share == pytest.approx(0.75, abs=0.02)
    assert np.mean((label_model.posterior(votes) > 0.5) == is_clean[:, 0]) > np.mean(
        (votes.sum(1) >= 0) == is_clean[:, 0]
    )


def test_held_out_junk_is_rejected_and_clean_text_is_kept(spark, model):
    rows = [(1, clean(seed)) for seed in range(1000, 1060)] + [
        (0, junk(seed)) for seed in range(1000, 1040)
    ]
    rows += [
        (1, make_prose(1, 30_000)),
        (0, make_prose(2, 500) + f" {junk(1)}" * 200),
        (0, None),
        (0, " "),
    ]
    classified_df = classify_quality(
        with_conflicting_columns(documents(spark, rows), "quality", "kept"), model
    )
    assert_rows_equal(
        classified_df.groupBy("doc_id", "kept").count(), [(1, True, 61), (0, False, 43)]
    )


def test_retains_all_documents_in_clean_corpus(spark):
    docs_df = documents(spark, map(clean, range(60)))
    assert drop_low_quality(docs_df, train_quality_model(docs_df)).count() == 60


def test_abuse_rule_learns_toxic_words_and_filters_unlabelled_documents(spark, model):
    # The insult is made up for the test.
    texts = [
        clean(seed) + (" You Gronkle!" if seed % 10 == 0 else " You.")
        for seed in range(120)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, (None, clean(1))]), "kept"
    )
    labels = [(seed, int(seed % 10 == 0)) for seed in range(100)] + [
        (None, 1),
        (101, None),
        (0, 1),
    ]
    abuse_rule = fit_abuse_rule(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    filtered_df = drop_low_quality(docs_df, model, abuse_rule)
    assert abuse_rule.words == ["gronkle"] and filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [(None,), *((seed,) for seed in range(120) if seed % 10)],
    )
