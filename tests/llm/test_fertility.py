import base64
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece

from cartlake.llm import fertility
from cartlake.llm.byte_pairs import BytePairs, read_vocabulary
from cartlake.llm.fertility import (
    OutlierBand,
    Vocabularies,
    apply_fertility_rules,
    add_text_metrics,
    compute_peer_quartiles,
)
from cartlake.llm.jobs import SENTENCEPIECE_MODEL_FILE, RANK_FILE
from cartlake.llm.words import Words
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_words,
    make_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def byte_pairs():
    return BytePairs(read_vocabulary(RANK_FILE))


@pytest.fixture(scope="module")
def vocabularies(byte_pairs):
    return Vocabularies(byte_pairs, read_vocabulary(SENTENCEPIECE_MODEL_FILE))


def test_text_metrics_match_per_word_reference(spark, byte_pairs, vocabularies):
    model = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(SENTENCEPIECE_MODEL_FILE)
    )

    def compute_expected_metrics(text):
        words = re.findall(r"[^\x20\x09-\x0d]+", text)
        word_chars = sum(map(len, words))
        lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_positions = {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
        tokens = [
            token
            for word in words
            for token in byte_pairs.encoding.encode_ordinary(f" {word}")
        ]
        pieces = [piece for word in words for piece in model.encode(word)]
        return (
            *(len(words), word_chars, len(re.findall(r"[#*$%&|<>]", text))),
            *(len(lines) - len(set(lines)), len(repeated_positions)),
            *(word_chars / max(len(ids), 1) for ids in (tokens, pieces)),
            sum(map(model.is_byte, pieces)) / max(len(pieces), 1),
            sum(
                (
                    -n / len(tokens) * math.log2(n / len(tokens))
                    for n in Counter(tokens).values()
                ),
                0.0,
            ),
        )

    repetitive_texts = ["a b c A b c a b c d\n \n \nx\nx\nx\r\n<#|>", "a a a a"]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *repetitive_texts,
        "ᚠᚢᚦ runes",
        make_prose(1, 5_000, "de"),
    ]
    metrics_df = add_text_metrics(
        with_conflicting_columns(documents(spark, texts), "n_words"), vocabularies
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("chars_per_token", "chars_per_piece", "byte_fallback_share", "token_entropy"),
    )
    assert_rows_equal(
        metrics_df,
        [
            (doc_id, *compute_expected_metrics(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_word_cache_eviction_preserves_tokens(byte_pairs, vocabularies, monkeypatch):
    monkeypatch.setattr(fertility, "_MOST_REMEMBERED_WORDS", 150)
    for seed in range(5):
        tokens, _, _ = vocabularies.tokenize(
            Words.between_spaces(pa.array([make_prose(seed, 100)]))
        )
        assert tokens[0].tolist() == byte_pairs.encoding.encode_ordinary(
            f" {make_prose(seed, 100)}"
        )


def test_detects_outliers_per_language_or_script(spark, vocabularies):
    rng = random.Random(0)
    clean = [
        (make_prose(seed, 80 + 9 * seed, lang), lang)
        for lang in ("en", "ru")
        for seed in range(40)
    ]
    clean += [
        (make_prose("no language", 200, "ru"), None),
        (make_prose("rare language", 200, "ru"), "bg"),
        clean[0],
    ]
    # Synthetic low-quality documents.
    low_quality = [
        (
            " ".join(base64.b64encode(rng.randbytes(12)).decode() for _ in range(99)),
            "en",
        ),
        (
            " ".join(
                "".join(rng.choices("ᚠᚢᚦᚨᚱᚲ", k=2)) + word for word in make_words(0, 99)
            ),
            "en",
        ),
        (
            " ".join(
                word + rng.choice(["###", "&&&", "%%%"]) for word in make_words(0, 99)
            ),
            None,
        ),
        (" ".join(f"buy {word} now" for word in make_words(0, 99)), "en"),
    ]
    base_failures = [
        (text, "en")
        for text in [
            *EDGE_CASE_TEXTS,
            make_prose(1, 49),
            make_prose(2, 30) + f" {make_prose(2, 30)}",
        ]
    ]
    rows_by_id = {1: clean, 2: low_quality, None: base_failures}
    docs = with_conflicting_columns(
        documents(
            spark,
            [(doc_id, *row) for doc_id, rows in rows_by_id.items() for row in rows],
        ),
        "kept",
    )
    counts_df = (
        apply_fertility_rules(docs, vocabularies)
        .groupBy("doc_id", "base_failed", "kept")
        .count()
    )
    expected = [
        (1, False, True, len(clean)),
        (2, False, False, len(low_quality)),
        (None, True, False, len(base_failures)),
    ]
    assert_rows_equal(counts_df, expected)


def test_peer_quartiles_match_sort_based_reference(spark):
    rng = random.Random(1)
    group_sizes = {"en": 1001, "de": 42, "fr": 29, None: 35}
    values_by_lang = {
        lang: [rng.uniform(1, 5) for _ in range(size)]
        for lang, size in group_sizes.items()
    }
    rows = [
        ("Latin", lang, value)
        for lang, values in values_by_lang.items()
        for value in values
    ]
    metrics_df = spark.createDataFrame(
        rows, "script string, lang string, chars_per_token double"
    )

    def compute_quartiles(values):
        return (
            math.floor(sorted(values)[math.ceil(len(values) * q) - 1] * 200) / 200
            for q in (0.25, 0.75)
        )

    bands = [
        OutlierBand("chars_per_token", below=0.4, above=None),
        OutlierBand("chars_per_token", below=None, above=0.8),
    ]
    quartiles_df = compute_peer_quartiles(metrics_df, bands, min_peers=30).select(
        "lang", "quartiles.chars_per_token.*"
    )
    peer_groups = {
        "en": values_by_lang["en"],
        "de": values_by_lang["de"],
        None: sum(values_by_lang.values(), []),
    }
    assert_rows_equal(
        quartiles_df,
        [(lang, *compute_quartiles(values)) for lang, values in peer_groups.items()],
    )
