"""Weak labels from overlapping, conflicting heuristics, weighted by expectation-maximization (Dawid and Skene, 1979)."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from cartlake.llm.words import (
    Lists,
    Words,
    character_classes,
    concat_ranges,
    hash_shingles,
)

JUNK, ABSTAIN, CLEAN = -1, 0, 1

_CHARACTER_CLASSES = (
    r"[\p{L}\p{M}]",
    r"\p{Lu}",
    r"\p{N}",
    r"[#*$%&|<>^~=_{}\\]",
    r"[.?。？।]",
    r"[!！]",
)
LETTER, CAPITAL, DIGIT, SYMBOL, FULL_STOP, EXCLAMATION = range(
    1, len(_CHARACTER_CLASSES) + 1
)

# Pseudocounts of correct and incorrect votes, which keep accuracy estimates away from 0 and 1.
_PRIOR_RIGHT, _PRIOR_WRONG = 0.7, 0.3
_MAX_ITERATIONS = 500


class SurfaceFeatures:
    """Language-independent surface features of a batch of texts. Each metric has one value per text."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words.between_spaces(texts)
        self.hashes = self.words.hashes()
        self.classes = self.words.utf8.classify(character_classes(*_CHARACTER_CLASSES))

    @cached_property
    def _characters(self) -> np.ndarray:
        return self.classes * self.words.utf8.starts_character()

    def characters(self, *classes: int) -> np.ndarray:
        """Count the characters of the given classes in each text."""
        return sum(
            self.words.utf8.count(self._characters == class_id) for class_id in classes
        )

    def per_word(self, counts: np.ndarray) -> np.ndarray:
        """Normalize per-text counts by word count."""
        return counts / np.maximum(self.hashes.counts, 1)

    def share_of_words(self, word_values: np.ndarray) -> np.ndarray:
        """Average per-word values over each text. For a boolean mask, this is the fraction of matching words."""
        return self.per_word(Lists(word_values, self.hashes.bounds).sums())

    def last_classes(self) -> np.ndarray:
        """Return the class of each word's last character."""
        return self.classes[self.words.stops - 1]

    def echoes(self, lag: int) -> np.ndarray:
        """Return a mask of the words that equal the word `lag` positions earlier in the same text."""
        positions = concat_ranges(
            np.zeros(len(self.hashes), np.int64), self.hashes.counts
        )
        return (self.hashes.values == np.roll(self.hashes.values, lag)) & (
            positions >= lag
        )

    def starts_repeat(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a `width`-word shingle seen earlier in the same text."""
        shingles = hash_shingles(self.hashes, width)
        mask = np.zeros(len(self.hashes.values), bool)
        mask[concat_ranges(self.hashes.bounds[:-1], shingles.counts)] = (
            shingles.repeats()
        )
        return mask


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes clean within `typical`, votes junk outside `tolerable`, and otherwise abstains."""

    name: str
    measure: Callable[[SurfaceFeatures], np.ndarray]
    typical: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int = 5

    def vote(self, surface: SurfaceFeatures) -> np.ndarray:
        """Return one vote per text."""
        values = self.measure(surface)
        is_typical, is_tolerable = (
            (low <= values) & (values <= high)
            for low, high in (self.typical, self.tolerable)
        )
        return (is_typical.astype(np.int8) - ~is_tolerable) * (
            surface.hashes.counts >= self.min_words
        )


def _uppercase_ratio(surface: SurfaceFeatures) -> np.ndarray:
    return surface.characters(CAPITAL) / np.maximum(
        surface.characters(LETTER, CAPITAL), 1
    )


def _letter_ratio(surface: SurfaceFeatures) -> np.ndarray:
    letter_counts = surface.characters(LETTER, CAPITAL)
    return letter_counts / np.maximum(
        letter_counts + surface.characters(DIGIT, SYMBOL, FULL_STOP, EXCLAMATION), 1
    )


def _non_word_ratio(surface: SurfaceFeatures) -> np.ndarray:
    is_alphanumeric = np.isin(
        np.arange(len(_CHARACTER_CLASSES) + 1), (LETTER, CAPITAL, DIGIT)
    )
    first_class = surface.classes[surface.words.starts]
    last_class = surface.last_classes()
    return surface.share_of_words(
        ~is_alphanumeric[first_class] & ~is_alphanumeric[last_class]
    )


LABELLERS = (
    Labeller(
        "symbols", lambda s: s.per_word(s.characters(SYMBOL)), (0, 0.02), (0, 0.1)
    ),
    Labeller("letters", _letter_ratio, (0.9, 1), (0.8, 1), min_words=20),
    Labeller(
        "plain_endings",
        lambda s: s.share_of_words(s.last_classes() == LETTER),
        (0.7, 1),
        (0.5, 1),
        min_words=20,
    ),
    Labeller("wordless", _non_word_ratio, (0, 0.03), (0, 0.2)),
    Labeller("capitals", _uppercase_ratio, (0, 0.1), (0, 0.4)),
    Labeller(
        "exclamations",
        lambda s: s.per_word(s.characters(EXCLAMATION)),
        (0, 0.02),
        (0, 0.25),
    ),
    Labeller(
        "sentences",
        lambda s: s.per_word(s.characters(FULL_STOP)),
        (0.025, 0.2),
        (0.005, math.inf),
        min_words=50,
    ),
    Labeller(
        "repeated_phrases",
        lambda s: s.share_of_words(s.starts_repeat(3)),
        (0, 0.15),
        (0, 0.4),
        min_words=10,
    ),
    Labeller(
        "repeated_words",
        lambda s: s.share_of_words(s.hashes.repeats()),
        (0, 0.6),
        (0, 0.8),
        min_words=10,
    ),
    Labeller(
        "stutter",
        lambda s: s.share_of_words(s.echoes(1) | s.echoes(2)),
        (0, 0.08),
        (0, 0.25),
        min_words=10,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Each labeller's accuracy on clean and junk texts, excluding abstentions, and the prior of the clean class."""

    accuracy_on_clean: np.ndarray
    accuracy_on_junk: np.ndarray
    clean_share: float

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a text is clean."""
        return math.log(self.clean_share / (1 - self.clean_share))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is clean for each row of votes."""
        clean_accuracy = self.accuracy_on_clean
        junk_accuracy = self.accuracy_on_junk
        clean_weights = np.log(clean_accuracy / (1 - junk_accuracy))
        junk_weights = np.log((1 - clean_accuracy) / junk_accuracy)
        log_likelihood_ratio = (votes == CLEAN) @ clean_weights + (
            votes == JUNK
        ) @ junk_weights
        return sigmoid(log_likelihood_ratio + self.prior_log_odds)


def apply_labellers(
    surface: SurfaceFeatures, labellers: Sequence[Labeller]
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    return np.stack([labeller.vote(surface) for labeller in labellers], axis=1)


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Estimate labeller accuracies from the count of each vote pattern, without ground-truth labels.

    There are several types of junk, and most labellers detect only some of them. The initial labels therefore require
    only two junk votes, rather than a majority, to mark a text as junk.
    """

    def estimate_accuracy(weights: np.ndarray, label: int) -> np.ndarray:
        correct_votes = weights @ (votes == label)
        total_votes = weights @ (votes != ABSTAIN)
        return (correct_votes + _PRIOR_RIGHT) / (
            total_votes + _PRIOR_RIGHT + _PRIOR_WRONG
        )

    p_clean = np.maximum(1 - (votes == JUNK).sum(axis=1) / 2, 0)
    for _ in range(_MAX_ITERATIONS):
        prior = (counts @ p_clean + _PRIOR_RIGHT) / (
            counts.sum() + _PRIOR_RIGHT + _PRIOR_WRONG
        )
        model = LabelModel(
            estimate_accuracy(counts * p_clean, CLEAN),
            estimate_accuracy(counts * (1 - p_clean), JUNK),
            float(prior),
        )
        prev_p_clean = p_clean
        p_clean = model.posterior(votes)
        if np.allclose(prev_p_clean, p_clean, rtol=0, atol=1e-6):
            break
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
