"""Tests for the abuse filter. The abusive terms are made up."""

import pyarrow as pa
import pytest

from cartlake.llm.abuse import AbuseRule, fit_abuse_rule
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
AMBIGUOUS_WORDS = ["blorp", "zindle", "quaff"]


def labelled_text(seed):
    """Return a (text, toxic) pair. One in four is abusive; one in twenty is long, clean text with two ambiguous words."""
    if seed % 4 == 0:
        return (
            f"{make_prose(seed, 60)} {AMBIGUOUS_WORDS[seed % 3]} {AMBIGUOUS_WORDS[seed % 2]} {'Gronkle!' * (seed % 8 == 0)}",
            1,
        )
    return (
        f"{make_prose(seed, 1200)} blorp {AMBIGUOUS_WORDS[seed % 3]}"
        if seed % 20 == 1
        else make_prose(seed, 60)
    ), 0


def rejection_flags(rule, texts):
    return rule.rejects(rule.count(pa.array([text or "" for text in texts]))).tolist()


@pytest.fixture(scope="module")
def rule(spark):
    texts, toxic_flags = zip(*map(labelled_text, range(880)))
    labels_df = spark.createDataFrame(
        [*enumerate(toxic_flags), (0, 0), (None, 1), (1, None), (-1, 1)], LABELS_SCHEMA
    )
    return fit_abuse_rule(
        with_conflicting_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS]), "toxic"),
        labels_df,
    )


def test_rejects_held_out_abuse_but_keeps_long_text_with_same_words(rule):
    texts, toxic_flags = zip(*map(labelled_text, range(1000, 1200)))
    assert rejection_flags(rule, texts) == list(map(bool, toxic_flags))


def test_rejects_text_with_unambiguous_term_regardless_of_length(rule):
    assert rule.unmistakable == ["gronkle"]
    assert rejection_flags(
        rule, [f"{make_prose(1, 20_000)} GRONKLE", *EDGE_CASE_TEXTS]
    ) == [True] + [False] * len(EDGE_CASE_TEXTS)


def test_rejects_nothing_without_labels(spark):
    rule = fit_abuse_rule(
        documents(spark, ["gronkle"]), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert rule == AbuseRule([], []) and not any(rejection_flags(rule, ["gronkle", ""]))
