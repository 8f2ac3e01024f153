import re

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, repeat

from cartlake.llm import corpus
from cartlake.llm.batches import BATCH_BYTES, sanitize_text, with_batch_columns
from cartlake.llm.words import Words, hash_shingles
from cartlake.session import settings as session_settings
from tests.comparing import assert_rows_equal
from tests.llm.texts import documents, shingle_set, with_conflicting_columns

BATCHES = st.lists(
    st.text("ab \n\x0b\x00\x1cé 語😀.", max_size=80), min_size=1, max_size=5
)
deterministic_settings = settings(deadline=None, derandomize=True, max_examples=60)


def decode_words(words):
    return words.strings(np.arange(len(words.starts))).to_pylist()


@deterministic_settings
@given(BATCHES)
def test_tokenization_matches_regex(texts):
    batch = pa.array(["skipped", *texts])[1:]
    tokenizations = (Words.between_spaces(batch), r"[^\x20\x09-\x0d]+"), (
        Words.made_of(r"\p{L}", batch),
        r"\p{L}+",
    )
    for words, pattern in tokenizations:
        expected = [regex.findall(pattern, text) for text in texts]
        assert decode_words(words) == sum(expected, [])
        assert words.hashes().counts.tolist() == list(map(len, expected))
        assert "".join(decode_words(words.cut_to(5))) == "".join(
            decode_words(words)
        ) and all(decode_words(words.cut_to(5)))


@deterministic_settings
@given(BATCHES, st.integers(1, 4))
def test_hashes_match_iff_shingles_are_equal(texts, width):
    hashes = hash_shingles(
        Words.between_spaces(pa.array(texts)).hashes(), width, short_as_one=True
    ).distinct()
    expected = [
        shingle_set(re.findall(r"[^\x20\x09-\x0d]+", text), width) for text in texts
    ]
    assert hashes.counts.tolist() == list(map(len, expected))
    assert len(set(hashes.values)) == len(set().union(*expected))


def test_word_hash_depends_on_every_byte():
    words = (
        ["a" * length for length in range(1, 70)]
        + ["a" * pos + "b" + "a" * (69 - pos) for pos in range(70)]
        + ["a\0"]
    )
    assert len(set(Words.between_spaces(pa.array(words)).hashes().values)) == len(words)


def test_arrow_batch_size_is_capped_regardless_of_session_config(spark):
    texts_df = spark.range(0, 200, 1, 1).select(repeat(lit("x"), 50_000).alias("text"))
    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1g"}):
        sizes_df = with_batch_columns(
            texts_df,
            lambda batch: {"size": [batch.nbytes] * len(batch)},
            "size long",
            sanitize_text(),
        )
        assert sizes_df.agg(count("*"), F.max("size") <= 2 * BATCH_BYTES).first() == (
            200,
            True,
        )


def test_deduplicates_rows_by_doc_id(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, [(1, "a"), (1, "b"), (1, "b"), (2, None), (2, None), (None, "c")]
        ),
        "row",
    )
    deduplicated_df = corpus.deduplicate_by_doc_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), [(1, "b"), (2, None)])


@pytest.mark.parametrize("words, is_built", [(4, True), (2, False)])
def test_saturated_key_filter_does_not_affect_results(
    spark, monkeypatch, words, is_built
):
    monkeypatch.setattr(corpus, "_MOST_FILTER_WORDS", words)
    assert (
        corpus.KeyFilter.of(spark.range(0, 300, 3, 1)).words is not None
    ) == is_built
    input_df = with_conflicting_columns(
        spark.range(0, 300, 1, 2).union(spark.sql("SELECT NULL")), "unwanted"
    )
    filtered_df = corpus.exclude_stored_keys(
        input_df, col("id"), spark.range(0, 300, 3, 1)
    )
    assert_rows_equal(
        filtered_df,
        [(key, "mine", "mine") for key in [None, *range(1, 300, 3), *range(2, 300, 3)]],
    )
