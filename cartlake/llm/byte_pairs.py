"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

import base64
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartlake.llm.batches import Columns, sanitize_text, with_batch_columns
from cartlake.llm.words import Lists, counts_to_offsets

# Pre-tokenization pattern for GPT-2 family rank files. Each pre-token is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARACTERS = 16_384

# Limits the broadcast size. The largest public vocabularies are only a few megabytes.
_MAX_VOCABULARY_BYTES = 64 << 20

# Matches the last character before whitespace, or a letter or digit before punctuation. Splitting after a match is
# safe because it always ends a pre-token and SPLIT_PATTERN has no lookbehind. Only letters present in every Unicode
# version are listed, since tiktoken bundles its own Unicode tables.
_SAFE_SPLIT_PATTERN = regex.compile(
    r"\P{White_Space}(?=\p{White_Space})|[A-Za-z0-9ぁ-ん一-龥](?=[!-/:-@\[-`{-~、。，])"
)

# tiktoken's regex overflows its stack on very long whitespace runs, so those pre-tokens are matched here instead.
_LONG_WHITESPACE_PATTERN = regex.compile(r"\p{White_Space}{1024,}(?!\P{White_Space})")
_LONG_WHITESPACE_LOOKAHEAD = regex.compile(r"\P{White_Space}(?=\p{White_Space}{1025})")


def read_vocabulary(filename: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
    if path.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return path.read_bytes()


class BytePairs:
    """BPE tokenizer built from rank file contents. It is broadcast, so executors do not need a copy of the file."""

    def __init__(
        self, rank_file: bytes, chunk_characters: int = CHUNK_CHARACTERS
    ) -> None:
        self._rank_file = rank_file
        self._chunk_characters = chunk_characters

    def __reduce__(self) -> tuple:
        return BytePairs, (self._rank_file, self._chunk_characters)

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The underlying tiktoken encoding, without special tokens."""
        return self._with_pattern(SPLIT_PATTERN)

    @cached_property
    def _as_one_piece(self) -> tiktoken.Encoding:
        return self._with_pattern(r"(?s).+")

    def _with_pattern(self, pattern: str) -> tiktoken.Encoding:
        fields = self._rank_file.split()
        ranks = dict(zip(map(base64.b64decode, fields[0::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as token IDs. Long texts are encoded in chunks, which does not change the result."""
        return np.concatenate(
            [np.array(ids, np.int32) for ids in self._encode_chunks(text)]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token IDs to raw bytes, which may contain incomplete UTF-8 sequences."""
        chunks = (
            ids[start : start + CHUNK_CHARACTERS]
            for start in range(0, len(ids), CHUNK_CHARACTERS)
        )
        return b"".join(self.encoding.decode_bytes(chunk.tolist()) for chunk in chunks)

    def _encode_chunks(self, text: str) -> Iterator[list[int]]:
        start = 0
        while len(text) - start > self._chunk_characters:
            if whitespace_match := _LONG_WHITESPACE_PATTERN.match(text, start):
                stop = whitespace_match.end()
                encoding = self._as_one_piece
            else:
                stop = self._next_cut(text, start)
                encoding = self.encoding
            yield encoding.encode_ordinary(text[start:stop])
            start = stop
        yield self.encoding.encode_ordinary(text[start:])

    def _next_cut(self, text: str, start: int) -> int:
        boundary = _SAFE_SPLIT_PATTERN.search(text, start + self._chunk_characters - 1)
        stop = boundary.end() if boundary else len(text)
        if stop - start > 2 * self._chunk_characters and (
            match := _LONG_WHITESPACE_LOOKAHEAD.search(text, start, stop)
        ):
            return match.end()
        return stop


def encode_texts(documents: DataFrame, tokenizer: BytePairs) -> DataFrame:
    """Tokenize each row's full `text` into a `token_ids` column, replacing any existing column of that name.

    Null text produces an empty array. Special token strings are treated as ordinary text. Rows are encoded
    independently without a shuffle, so duplicate rows and missing document IDs do not affect the result.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> Columns:
        return {"token_ids": _encode_batch(broadcast_tokenizer.value, texts).to_arrow()}

    return with_batch_columns(
        documents, encode, "token_ids array<int>", sanitize_text()
    )


def decode_ids(encoded: DataFrame, tokenizer: BytePairs) -> DataFrame:
    """Decode each row's `token_ids` into a binary `decoded` column, replacing any existing column of that name.

    A null array decodes to empty bytes. An out-of-vocabulary ID fails the job, as it indicates a tokenizer mismatch.
    """
    broadcast_tokenizer = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(token_ids: pa.ListArray) -> Columns:
        return {
            "decoded": list(
                map(broadcast_tokenizer.value.decode, Lists.from_arrow(token_ids))
            )
        }

    return with_batch_columns(encoded, decode, "decoded binary", col("token_ids"))


def encode_and_verify(documents: DataFrame, tokenizer: BytePairs) -> DataFrame:
    """Tokenize like `encode_texts` and, in the same pass, set `round_trips` if the IDs decode back to the text."""
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> Columns:
        token_ids = _encode_batch(broadcast_tokenizer.value, texts)
        decoded = pa.array(
            map(broadcast_tokenizer.value.decode, token_ids), pa.large_binary()
        )
        return {
            "token_ids": token_ids.to_arrow(),
            "round_trips": pc.equal(decoded, texts.cast(pa.large_binary())),
        }

    return with_batch_columns(
        documents, encode, "token_ids array<int>, round_trips boolean", sanitize_text()
    )


def _encode_batch(tokenizer: BytePairs, texts: pa.Array) -> Lists:
    token_ids = list(map(tokenizer.encode, texts.to_pylist()))
    return Lists(
        np.concatenate(token_ids), counts_to_offsets(list(map(len, token_ids)))
    )
