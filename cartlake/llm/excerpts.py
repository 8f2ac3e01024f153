"""Vectorized comparison of short excerpt pairs based on runs of matching shingles.

Two versions of a passage share a few long runs, so the cost per pair is roughly proportional to its edit count.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from cartlake.llm.words import (
    Lists,
    counts_to_offsets,
    find_first_occurrences,
    mix64,
    concat_ranges,
    hash_shingles,
)


class ShingleRuns(NamedTuple):
    """Runs of consecutive shingles whose first occurrences in the other excerpt are also consecutive.

    `places` holds each run's start position on the other side. Runs are sorted by pair and start.
    """

    pairs: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    places: np.ndarray


class Excerpts:
    """A batch of word lists and their `width`-word shingles, indexed globally across all lists."""

    def __init__(self, words: Lists, width: int, min_words: int) -> None:
        self._width, self._min_words = width, min_words
        self.words = Lists(mix64(words.values), words.bounds)
        self.tokens = hash_shingles(self.words, width)
        self.owners = self.tokens.owners
        dup_idx = np.flatnonzero(self.tokens.repeats(first_too=True))
        dup_idx = dup_idx[np.argsort(self.tokens.values[dup_idx], kind="stable")]
        matches_previous = (np.diff(self.tokens.values[dup_idx]) == 0) & (
            np.diff(self.owners[dup_idx]) == 0
        )
        repeat_idx = dup_idx[1:][matches_previous]
        self.is_new = np.ones(len(self.owners), bool)
        self.is_new[repeat_idx] = False
        self.repeats_before = counts_to_offsets(~self.is_new)
        self._previous = dup_idx[:-1][matches_previous][np.argsort(repeat_idx)]

    def runs_shared_with(self, other: "Excerpts") -> ShingleRuns:
        """Return the runs that each excerpt shares with the excerpt at the same index in `other`."""
        salted = [
            side.tokens.values + mix64(np.arange(len(side.words)))[side.owners]
            for side in (other, self)
        ]
        first_idx, codes = find_first_occurrences(np.concatenate(salted))
        match_idx = first_idx[codes[len(other.owners) :]]
        shared = np.flatnonzero(match_idx < len(other.owners))
        is_contiguous = (np.diff(shared + self.owners[shared]) == 1) & (
            np.diff(match_idx[shared]) == 1
        )
        heads, tails = _find_chain_endpoints(shared, is_contiguous)
        return ShingleRuns(self.owners[heads], heads, tails + 1, match_idx[heads])

    def similar_spans(
        self, other: "Excerpts", runs: ShingleRuns, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the pair index, start and end word offsets and score of spans meeting `threshold`, sorted by pair.

        A span below the threshold is split at its widest gap, using the middle one on ties. A passing span is
        returned in parts, split wherever the number of consecutive unmatched words exceeds the shingle width.
        """
        pairs, starts, stops, other_starts = runs
        spans, scores, splits = self._judged(other, runs, threshold)
        passed = np.flatnonzero(spans >= 0)
        is_near = starts[passed[1:]] - stops[passed[:-1]] < 2 * self._width
        heads, tails = _find_chain_endpoints(
            passed, is_near & (np.diff(spans[passed]) == 0)
        )
        offsets = self.tokens.bounds[self.owners[starts[heads]]]
        parts = (
            pairs[heads],
            starts[heads] - offsets,
            stops[tails] - offsets + self._width - 1,
            scores[heads],
        )

        # A shingle that occurs twice in the other text may have caused a split inside an exact match.
        splits = splits[stops[splits] == starts[splits + 1]]
        splits = splits[np.unique(pairs[splits], return_index=True)[1]]
        pair_idx, *bounds = self.verbatim_spans(
            self.owners[starts[splits]], other, other.owners[other_starts[splits]]
        )
        columns = [
            np.append(*arrays)
            for arrays in zip(
                parts, (pairs[splits][pair_idx], *bounds, np.ones(len(pair_idx)))
            )
        ]
        order = np.lexsort(
            [np.append(-spans[heads], np.ones_like(pair_idx)), columns[0]]
        )
        return tuple(column[order] for column in columns)

    def verbatim_spans(
        self, self_idx: np.ndarray, other: "Excerpts", other_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the pair index and start and end word offsets of exactly matching passages.

        The excerpts at `self_idx` are compared pairwise with those at `other_idx` in `other`.
        """
        left, right = (
            hash_shingles(words, self._min_words)
            for words in (self.words.take(self_idx), other.words.take(other_idx))
        )
        salts = mix64(np.arange(len(self_idx)))
        pair_idx = left.owners
        shared = np.flatnonzero(
            pd.Index(left.values + salts[pair_idx]).isin(
                right.values + salts[right.owners]
            )
        )
        heads, tails = _find_chain_endpoints(
            shared, np.diff(shared + pair_idx[shared]) == 1
        )
        offsets = left.bounds[pair_idx[heads]]
        return pair_idx[heads], heads - offsets, tails - offsets + self._min_words

    def _judged(
        self, other: "Excerpts", runs: ShingleRuns, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Score spans by Jaccard similarity, repeatedly splitting those below `threshold`.

        Returns each run's span id (the first run of its passing span, or -1), each run's span score, and the
        indices of the runs that precede a split.
        """
        pairs, starts, stops, other_starts = runs
        other_stops = other_starts + stops - starts
        run_offsets = counts_to_offsets(stops - starts)
        gaps = np.maximum(
            starts[1:] - stops[:-1] + 1, np.abs(other_starts[1:] - other_stops[:-1] + 1)
        )
        spans = np.full(len(pairs), -1)
        scores = np.zeros(len(pairs))
        is_split = np.zeros(len(pairs), bool)
        first, last = _find_chain_endpoints(np.arange(len(pairs)), np.diff(pairs) == 0)
        min_shingles = self._min_words - self._width + 1
        while len(first):
            is_long_enough = stops[last] - starts[first] >= min_shingles
            is_long_enough &= (
                run_offsets[last + 1] - run_offsets[first] >= threshold * min_shingles
            )
            first = first[is_long_enough]
            last = last[is_long_enough]
            counts = last - first + 1
            span_starts = starts[first]
            run_idx = concat_ranges(first, counts)
            offsets = counts_to_offsets(counts)[:-1]
            low = np.minimum.reduceat(other_starts[run_idx], offsets)
            high = np.maximum.reduceat(other_stops[run_idx], offsets)
            overlap = np.add.reduceat(
                self._unseen(
                    starts[run_idx], stops[run_idx], span_starts.repeat(counts)
                ),
                offsets,
            )
            jaccard = overlap / (
                self._unseen(span_starts, stops[last], span_starts)
                + other._unseen(low, high, low)
                - overlap
            )
            passes = jaccard >= threshold
            passed = concat_ranges(first[passes], counts[passes])
            spans[passed], scores[passed] = first[passes].repeat(
                counts[passes]
            ), jaccard[passes].repeat(counts[passes])

            first, last = first[~passes], last[~passes]
            gap_idx = Lists(
                concat_ranges(first, last - first), counts_to_offsets(last - first)
            )
            widths = gaps[gap_idx.values]
            widest = gap_idx.where(
                widths
                == np.maximum.reduceat(widths, gap_idx.bounds[:-1]).repeat(last - first)
            )
            split_idx = widest.values[widest.bounds[:-1] + widest.counts // 2]
            is_split[split_idx] = True
            first = np.append(first, split_idx + 1)
            last = np.append(split_idx, last)
        return spans, scores, np.flatnonzero(is_split)

    def _unseen(
        self, starts: np.ndarray, stops: np.ndarray, span_starts: np.ndarray
    ) -> np.ndarray:
        """Count the shingles in each range that have no earlier occurrence at or after `span_starts`."""
        if not len(self._previous):
            return stops - starts
        first_repeat = self.repeats_before[starts]
        counts = self.repeats_before[stops] - first_repeat
        is_seen = self._previous[
            concat_ranges(first_repeat, counts)
        ] >= span_starts.repeat(counts)
        return stops - starts - Lists(is_seen, counts_to_offsets(counts)).sums()


def _find_chain_endpoints(
    values: np.ndarray, links_to_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last value of each chain. `links_to_next` marks values chained to their successor."""
    breaks = np.flatnonzero(~links_to_next)
    return np.append(values[:1], values[breaks + 1]), np.append(
        values[breaks], values[-1:]
    )
