import math
from collections import Counter

import pytest
import regex

from cartlake.llm.language import identify_languages, train_language_model
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_prose,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (seed, make_prose(seed, 60 - 10 * rank, lang), lang)
    for rank, lang in enumerate(SYLLABLES)
    for seed in range(8)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(
            spark, [*TRAINING_ROWS, (1, "unlabelled qqq", None), (2, None, "xx")]
        ),
        3,
    )


def char_ngrams(word, size):
    padded = word if size == 1 else f" {word} "
    return (
        [padded[i : i + size] for i in range(len(padded) - size + 1)]
        if size
        else [word]
    )


def brute_force(text):
    counts = {(lang, size): Counter() for lang in SYLLABLES for size in range(4)}
    for _, training_text, lang in TRAINING_ROWS:
        for size in range(4):
            for word in regex.findall(r"\p{L}+", training_text.lower()):
                counts[lang, size].update(char_ngrams(word, size))
    words = regex.findall(r"\p{L}+", text.lower())
    costs = dict.fromkeys(SYLLABLES, 0.0)
    for word in words:
        for size in (0, 3, 2, 1):
            known_ngrams = [
                ngram
                for ngram in char_ngrams(word, size)
                if any(ngram in counts[lang, size] for lang in costs)
            ]
            unseen_prob = 0.1 / max(counts[lang, size].total() for lang in costs)
            for lang in costs:
                probs = (
                    counts[lang, size][ngram] / counts[lang, size].total()
                    for ngram in known_ngrams
                )
                costs[lang] -= sum(
                    math.log(prob or unseen_prob) / len(known_ngrams) for prob in probs
                )
            if known_ngrams:
                break
    best_lang = min(costs, key=costs.get)
    normalizer = sum(
        math.exp((costs[best_lang] - cost) / len(words)) for cost in costs.values()
    )
    return best_lang, pytest.approx(1 / normalizer, abs=1e-5)


@pytest.mark.parametrize("broadcast_costs", [0, 200, 100_000])
def test_scores_match_reference_backoff_for_any_broadcast_limit(
    spark, model, broadcast_costs
):
    mixed_text = f"{make_prose('a', 6, 'en')} {make_prose('b', 7, 'de')}"
    texts = [make_prose("new", 5, lang) for lang in SYLLABLES] + [
        mixed_text,
        "qqüqq",
        "qqq 語",
        TRAINING_ROWS[0][1],
    ]
    predictions = identify_languages(
        documents(spark, texts, lang=None), model, broadcast_costs
    ).collect()
    assert [tuple(row)[1:] for row in sorted(predictions)] == list(
        map(brute_force, texts)
    )


def test_identifies_held_out_texts_and_handles_edge_cases(spark, model):
    held_out = [
        (rank, make_prose(seed, 15, lang))
        for rank, lang in enumerate(SYLLABLES)
        for seed in range(100, 130)
    ]
    mostly_german = (1, f"{make_prose(1, 2_000, 'en')} {make_prose(2, 20_000, 'de')}")
    edge_cases = [
        (None if regex.search(r"\p{L}", text or "") else 9, text)
        for text in EDGE_CASE_TEXTS
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*held_out, mostly_german, *edge_cases]), "score", "costs"
    )
    predictions = identify_languages(docs_df, model).collect()
    assert model.languages == list(SYLLABLES) and len(predictions) == len(
        held_out
    ) + 1 + len(edge_cases)
    predicted_labels = {
        (row.doc_id, row.lang_pred) for row in predictions if row.doc_id is not None
    }
    assert predicted_labels == {*enumerate(SYLLABLES), (9, "und")}
    assert all(
        row.lang_pred in SYLLABLES and 0 < row.score <= 1
        for row in predictions
        if row.doc_id is None
    )
