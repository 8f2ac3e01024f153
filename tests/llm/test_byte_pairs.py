import base64

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairs,
    decode_ids,
    encode_texts,
    read_vocabulary,
)
from cartlake.llm.jobs import RANK_FILE
from tests.comparing import assert_rows_equal, executed_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    entries = map(bytes.split, read_vocabulary(RANK_FILE).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairs(read_vocabulary(RANK_FILE))


@pytest.fixture(scope="module")
def cutting_everywhere():
    return BytePairs(read_vocabulary(RANK_FILE), chunk_characters=1)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"ast'1.,! \n\t\x1c\x85 　é語。😀", "'ll", " the", "\n\n", "  "]
        ),
        max_size=30,
    )
)
def test_chunking_at_every_safe_boundary_preserves_token_ids(
    library, cutting_everywhere, parts
):
    assert cutting_everywhere.encode(
        "".join(parts)
    ).tolist() == library.encode_ordinary("".join(parts))


@pytest.mark.parametrize("end", ["", "word", " !"])
def test_long_whitespace_encoding_matches_tiktoken(library, tokenizer, end):
    text = "start" + "\n\n " * 15_000 + end
    assert tokenizer.encode(text).tolist() == library.encode_ordinary(text)


def test_whitespace_exceeding_tiktoken_limit_round_trips(tokenizer):
    text = "start" + "\n" * 1_200_000 + "end"
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_encode_texts_matches_tiktoken_and_round_trips(spark, library, tokenizer):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", make_prose(1, 20_000, "ru")]
    rows = [*enumerate(texts), (0, None), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    decoded_df = decode_ids(encode_texts(docs, tokenizer), tokenizer)
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(decoded_df.select("doc_id", "token_ids", "decoded"), expected)
    assert "Exchange" not in executed_plan(decoded_df)


def test_decode_ids_returns_raw_bytes_for_partial_character(spark, library, tokenizer):
    partial_ids = library.encode_ordinary("😀")[:1]
    decoded_df = decode_ids(
        spark.createDataFrame(
            [(partial_ids,), (None,)], "token_ids array<int>"
        ).coalesce(1),
        tokenizer,
    )
    assert_rows_equal(decoded_df.select("decoded"), [("😀".encode()[:3],), (b"",)])
