"""Vectorized tokenization and shingling of text batches, using flat NumPy arrays to avoid per-word Python code.

Words and shingles are compared by 64-bit hashes, which are deterministic across machines and batches.
"""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(_GOLDEN_GAMMA), -1, 1 << 64))
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def count_interval_coverage(
    starts: np.ndarray, stops: np.ndarray, length: int
) -> np.ndarray:
    """Count the half-open intervals that cover each position below `length`."""
    opened, closed = (
        np.bincount(np.asarray(endpoints, np.int64), minlength=length)[:length]
        for endpoints in (starts, stops)
    )
    return np.cumsum(opened - closed)


@dataclass(frozen=True)
class Lists:
    """A ragged array with one list of numbers per text. List `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Lists":
        """Convert from an Arrow list array, treating nulls as empty lists."""
        return cls(
            lists.flatten().to_numpy(),
            counts_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Hashes are reinterpreted as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.bounds[text] : self.bounds[text + 1]]

    @property
    def counts(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.counts)

    def sums(self) -> np.ndarray:
        """Return the sum of each list. Sums of hashes wrap around on overflow."""
        prefix_sums = np.cumsum(self.values)
        return np.diff(
            np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[self.bounds]
        )

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter the values of each list by a boolean mask."""
        return Lists(self.values[mask], counts_to_offsets(mask)[self.bounds])

    def take(self, indices: np.ndarray) -> "Lists":
        """Return the lists at the given indices."""
        counts = self.bounds[indices + 1] - self.bounds[indices]
        return Lists(
            self.values[concat_ranges(self.bounds[indices], counts)],
            counts_to_offsets(counts),
        )

    def repeats(self, *, first_too: bool = False) -> np.ndarray:
        """Return a mask of duplicate hashes within each list, including first occurrences only if `first_too`."""
        salted = self.values + np.repeat(mix64(np.arange(len(self))), self.counts)
        return pd.Index(salted).duplicated(False if first_too else "first")

    def distinct(self) -> "Lists":
        """Deduplicate the hashes within each list."""
        return self.where(~self.repeats())


class RollingHash:
    """Karp-Rabin hashes of arbitrary spans of a hash sequence, in constant time per span."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), _GOLDEN_GAMMA)), out=self._sums[1:]
        )
        self._inverse_powers = np.cumprod(np.full(len(values), _GOLDEN_GAMMA_INVERSE))

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the spans with the given `starts` and `lengths`."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        )


def hash_shingles(words: Lists, width: int, *, short_as_one: bool = False) -> Lists:
    """Hash every `width`-word shingle. A shorter text yields none, or one covering all its words if `short_as_one`."""
    widths = (
        np.clip(words.counts, 1, width) if short_as_one else np.full(len(words), width)
    )
    counts = np.maximum(words.counts - widths + 1, 0)
    hashes = RollingHash(words.values).at(
        concat_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
    )
    return Lists(hashes, counts_to_offsets(counts))


@dataclass(frozen=True)
class Utf8:
    """A UTF-8 buffer for a batch of texts, each followed by a space so that no word spans two texts."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Utf8":
        """Build the buffer from an Arrow string array, which must not contain nulls."""
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
        return cls(np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets)

    def classify(self, class_table: np.ndarray) -> np.ndarray:
        """Map each byte to the class of its character, using a lookup table from `character_classes`."""
        byte_classes = np.take(class_table, self.data)
        lead_offsets = np.flatnonzero(self.data >= 0xC0)
        lengths = (
            2 + (self.data[lead_offsets] >= 0xE0) + (self.data[lead_offsets] >= 0xF0)
        )
        multibyte_offsets = concat_ranges(lead_offsets, lengths)
        code_points = np.frombuffer(
            self.data[multibyte_offsets].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        byte_classes[multibyte_offsets] = np.repeat(class_table[code_points], lengths)
        return byte_classes

    def starts_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a code point."""
        return self.data & 0xC0 != 0x80

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int64)


@cache
def character_classes(*patterns: str) -> np.ndarray:
    """Build a lookup table from code point to the 1-based index of the last matching pattern, or 0 if none match."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    class_table = np.zeros(len(characters), np.uint8)
    for class_id, pattern in enumerate(patterns, 1):
        for match in regex.finditer(f"{pattern}+", characters):
            class_table[match.start() : match.end()] = class_id
    return class_table


@dataclass(frozen=True)
class Words:
    """The byte offsets of the words in a batch of texts."""

    utf8: Utf8
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace."""
        utf8 = Utf8.of(texts)
        return cls._runs(
            utf8, (utf8.data != 0x20) & ((utf8.data < 0x09) | (utf8.data > 0x0D))
        )

    @classmethod
    def made_of(cls, char_class: str, texts: pa.Array) -> "Words":
        """Tokenize into runs of a regex character class, which must not match the space character."""
        utf8 = Utf8.of(texts)
        return cls._runs(utf8, utf8.classify(character_classes(char_class)).view(bool))

    @classmethod
    def _runs(cls, utf8: Utf8, in_word: np.ndarray) -> "Words":
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls(utf8, boundaries[0::2].copy(), boundaries[1::2].copy())

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.utf8.bounds)

    def cut_to(self, max_bytes: int) -> "Words":
        """Split long words at character boundaries into chunks of about `max_bytes`."""
        split_counts = np.maximum(self.stops - self.starts - 4, 0) // max_bytes
        if not split_counts.any():
            return self
        splits = np.repeat(self.starts, split_counts) + max_bytes * concat_ranges(
            np.ones_like(split_counts), split_counts
        )
        for _ in range(3):
            splits += self.utf8.data[splits] & 0xC0 == 0x80
        return Words(
            self.utf8,
            np.sort(np.append(self.starts, splits)),
            np.sort(np.append(self.stops, splits)),
        )

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as an Arrow string array."""
        lengths = self.stops[indices] - self.starts[indices]
        content = self.utf8.data[concat_ranges(self.starts[indices], lengths)]
        return pa.LargeStringArray.from_buffers(
            len(lengths),
            pa.py_buffer(counts_to_offsets(lengths)),
            pa.py_buffer(content),
        )

    def hashes(self) -> Lists:
        """Hash each word in 8-byte blocks."""
        data = self.utf8.data
        lengths = self.stops - self.starts
        blocks = np.ndarray(
            len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
        )
        first_block = blocks[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block + lengths.astype(np.uint64) * _GOLDEN_GAMMA)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            next_block = (
                blocks[self.starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_block)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                data[self.starts[index] : self.stops[index]]
            )
        return Lists(hashes, self.bounds)


def find_first_occurrences(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each distinct hash's first occurrence, and every hash's index into that array."""
    codes, _ = pd.factorize(hashes)
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1)), codes
