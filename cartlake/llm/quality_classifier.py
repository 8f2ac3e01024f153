"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document, a label model turns their votes into probabilistic labels, and those train
a logistic regression on hashed features. The classifier also scores texts on which the labellers abstain or disagree,
and learns the words and word shapes associated with junk.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from cartlake.llm.abuse import AbuseRule
from cartlake.llm.batches import (
    Columns,
    computed_struct,
    map_batches,
    sanitize_text,
    with_batch_columns,
)
from cartlake.llm.weak_labels import (
    LABELLERS,
    LabelModel,
    Labeller,
    SurfaceFeatures,
    apply_labellers,
    fit_label_model,
    sigmoid,
)
from cartlake.llm.words import Lists, counts_to_offsets, mix64
from cartlake.workspace import scratch_tables

NUM_FEATURES = 1 << 18

# Bounds the label model's input, which has at most 3 ** _MAX_LABELLERS distinct vote patterns.
_MAX_LABELLERS = 13
_PRIOR_WORDS = 10
_STEPS = 150
_LEARNING_RATE = 4.0
_MOMENTUM = 0.95
_PENALTY = 2e-5
_PREDICTION_SCHEMA = "quality double, n_abusive_words long, kept boolean"


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over hashed features, and the label model that produced its training labels."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is clean, or 0 for a text with no words."""
        surface = SurfaceFeatures(texts)
        log_odds = (
            surface.share_of_words(self.weights[_extract_features(surface)].sum(axis=0))
            + self.bias
        )
        # Feature frequencies are noisy in short texts, so shrink their scores towards the corpus prior.
        word_counts = surface.hashes.counts
        smoothed_log_odds = (
            word_counts * log_odds + _PRIOR_WORDS * self.label_model.prior_log_odds
        ) / (word_counts + _PRIOR_WORDS)
        return np.round(sigmoid(smoothed_log_odds), 6) * (word_counts > 0)


def train_quality_model(
    documents: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_texts: int = 10_000,
    sample_words: int = 2_500_000,
) -> QualityModel:
    """Fit the label model on the votes for all rows, then train the classifier on a bounded, weakly labelled sample.

    The sample is the distinct texts with the lowest hashes, up to `sample_texts` and `sample_words`, so it does not
    depend on ids or partitioning. Texts on which every labeller abstains are excluded. A model trained on no texts
    classifies everything as clean.
    """
    if len(labellers) > _MAX_LABELLERS:
        raise ValueError(f"at most {_MAX_LABELLERS} labellers are supported")
    texts = documents.select(xxhash64(sanitize_text()).alias("hash"), sanitize_text())

    def label_batch(hashes: pa.Array, batch: pa.Array) -> Columns:
        surface = SurfaceFeatures(batch)
        votes = apply_labellers(surface, labellers)
        has_votes = votes.any(axis=1)
        encoded_votes = list(map(bytes, votes[has_votes]))
        return {
            "hash": hashes.filter(has_votes),
            "words": surface.hashes.counts[has_votes],
            "votes": encoded_votes,
        }

    with scratch_tables(documents.sparkSession) as materialize:
        labelled = materialize(
            map_batches(texts, label_batch, "hash long, words long, votes binary")
        )
        pattern_counts = labelled.groupBy("votes").count().toArrow().sort_by("votes")
        sample = labelled.distinct().orderBy("hash").limit(sample_texts).toArrow()

    label_model = fit_label_model(
        _to_vote_matrix(pattern_counts, labellers), pattern_counts["count"].to_numpy()
    )
    word_counts = np.minimum(sample["words"].to_numpy(), NUM_FEATURES)
    sample = sample.filter(np.cumsum(word_counts) - word_counts < sample_words)
    features, frequencies = _extract_sample_features(texts, sample["hash"].to_numpy())
    labels = label_model.posterior(_to_vote_matrix(sample, labellers))
    return QualityModel(
        label_model,
        *_fit_scorer(features, frequencies, labels, label_model.prior_log_odds),
    )


def classify_quality(
    documents: DataFrame,
    model: QualityModel,
    abuse_rule: AbuseRule = AbuseRule(),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `quality` (0 to 1), `n_abusive_words` and `kept` columns, computed over each full text.

    A text is kept if its quality is at least `threshold` and `abuse_rule` does not reject it. A text that is null or
    has no words has quality 0. Rows are scored independently, regardless of id, and existing columns with these names
    are replaced.
    """
    classifier = _BatchClassifier(documents.sparkSession, model, abuse_rule, threshold)
    return with_batch_columns(
        documents, classifier, _PREDICTION_SCHEMA, sanitize_text()
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    abuse_rule: AbuseRule = AbuseRule(),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that `classify_quality` marks as `kept`, with their columns unchanged."""
    spark = documents.sparkSession
    prediction = computed_struct(
        spark,
        _BatchClassifier(spark, model, abuse_rule, threshold),
        _PREDICTION_SCHEMA,
        sanitize_text(),
    )
    return documents.where(prediction["kept"])


class _BatchClassifier:
    """Classifies a batch of texts. The model (fixed size) and the abuse rule (bounded size) are both broadcast."""

    def __init__(
        self,
        spark: SparkSession,
        model: QualityModel,
        abuse_rule: AbuseRule,
        threshold: float,
    ) -> None:
        self._judges = spark.sparkContext.broadcast((model, abuse_rule))
        self._threshold = threshold

    def __call__(self, texts: pa.Array) -> Columns:
        model, abuse_rule = self._judges.value
        quality = model.score(texts)
        abuse_counts = abuse_rule.count(texts)
        keep_mask = (quality >= self._threshold) & ~abuse_rule.rejects(abuse_counts)
        return {
            "quality": quality,
            "n_abusive_words": abuse_counts["n_abusive"],
            "kept": keep_mask,
        }


def _to_vote_matrix(table: pa.Table, labellers: Sequence[Labeller]) -> np.ndarray:
    return np.frombuffer(b"".join(table["votes"].to_pylist()), np.int8).reshape(
        -1, len(labellers)
    )


def _extract_features(surface: SurfaceFeatures) -> np.ndarray:
    """Return four hashed features per word: unigram, word shape, shape bigram and repetition flags."""
    words, classes = surface.words, surface.classes
    first_class = classes[words.starts].astype(np.int64)
    middle_class = classes[(words.starts + words.stops) // 2]
    shape = first_class << 8 | middle_class << 4 | surface.last_classes()
    next_shape = np.roll(shape, -1)
    next_shape[surface.hashes.bounds[1:][surface.hashes.counts > 0] - 1] = 0xFFF
    repeat_flags = (
        surface.echoes(1) * 4 + surface.echoes(2) * 2 + surface.starts_repeat(3)
    )
    feature_hashes = (
        mix64(namespace << 32 | values)
        for namespace, values in enumerate(
            (shape, shape << 12 | next_shape, repeat_flags)
        )
    )
    return (
        np.stack([surface.hashes.values, *feature_hashes]) & np.uint64(NUM_FEATURES - 1)
    ).view(np.int64)


def _extract_sample_features(
    texts: DataFrame, sorted_hashes: np.ndarray
) -> tuple[Lists, np.ndarray]:
    """Return feature indices and their counts normalized by word count for the texts in `sorted_hashes`, in order."""

    def featurize_batch(hashes: pa.Array, batch: pa.Array) -> Columns:
        in_sample = np.isin(hashes.to_numpy(), sorted_hashes)
        surface = SurfaceFeatures(batch.filter(in_sample))
        flat_indices, counts = np.unique(
            surface.hashes.owners * NUM_FEATURES + _extract_features(surface),
            return_counts=True,
        )
        offsets = counts_to_offsets(
            np.bincount(flat_indices // NUM_FEATURES, minlength=len(surface.hashes))
        )
        return {
            "hash": hashes.filter(in_sample),
            "features": Lists(flat_indices % NUM_FEATURES, offsets).to_arrow(),
            "frequencies": Lists(
                counts / surface.hashes.counts[flat_indices // NUM_FEATURES], offsets
            ).to_arrow(),
        }

    candidates = texts.where(
        col("hash") <= (int(sorted_hashes[-1]) if len(sorted_hashes) else lit(None))
    )
    featurized = map_batches(
        candidates,
        featurize_batch,
        "hash long, features array<int>, frequencies array<float>",
    )
    table = featurized.dropDuplicates(["hash"]).toArrow().sort_by("hash")
    features, frequencies = (
        Lists.from_arrow(table[name].combine_chunks())
        for name in ("features", "frequencies")
    )
    return features, frequencies.values


def _fit_scorer(
    features: Lists, frequencies: np.ndarray, labels: np.ndarray, bias: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels, using gradient descent with momentum and a small L2 penalty."""
    weights = np.zeros(NUM_FEATURES + 1)
    velocity = np.zeros(NUM_FEATURES + 1)
    weights[-1] = bias
    indices = features.values.astype(np.intp)
    counts = features.counts
    for _ in range(_STEPS if len(labels) else 0):
        scores = sigmoid(
            np.add.reduceat(weights[indices] * frequencies, features.bounds[:-1])
            + weights[-1]
        )
        errors = (scores - labels) / len(labels)
        gradient = (
            np.bincount(indices, np.repeat(errors, counts) * frequencies, NUM_FEATURES)
            + _PENALTY * weights[:-1]
        )
        velocity = _MOMENTUM * velocity - _LEARNING_RATE * np.append(
            gradient, errors.sum()
        )
        weights += velocity
    return weights[:-1], float(weights[-1])
