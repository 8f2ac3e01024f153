"""Detect abusive text that surface heuristics miss, using a lexicon learned from labelled documents.

Most abusive words also have harmless uses, and a long clean document is likely to contain a few. The minimum count and
fraction of abusive words needed to flag a document are therefore also tuned on the labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from cartlake.llm.batches import Columns, map_batches, sanitize_text
from cartlake.llm.words import Lists, Words, find_first_occurrences
from cartlake.workspace import scratch_tables

# Precision a word must reach to be high-confidence, after smoothing with one extra clean document.
_HIGH_CONFIDENCE_PRECISION = 0.99
# Candidate thresholds for the grid search, strictest (lowest) first.
_MIN_COUNT_GRID = (1, 2, 3)
_MIN_SHARE_GRID = (0.0, *np.geomspace(1e-4, 0.1, 25).tolist())


@dataclass(frozen=True)
class AbuseRule:
    """Lexicon-based classifier for abusive text.

    A text is flagged if matches from `words` number at least `min_count` and make up at least `min_share` of its words,
    or if it contains any high-confidence word from `unmistakable`.

    Texts are tokenized into lowercased runs of letters. A text with no words is never flagged, and a rule with empty
    word lists flags nothing.
    """

    words: Sequence[str] = ()
    unmistakable: Sequence[str] = ()
    min_count: int = 1
    min_share: float = 0.0

    @cached_property
    def _hashes(self) -> list[np.ndarray]:
        return [
            _words(pa.array(lexicon, pa.string())).hashes().values
            for lexicon in (self.words, self.unmistakable)
        ]

    def count(self, texts: pa.Array) -> Columns:
        """Count the words (`n_words`) and lexicon matches (`n_abusive`, `n_unmistakable`) in each full text."""
        hashes = _words(texts).hashes()
        index = pd.Index(hashes.values)
        n_abusive, n_high_confidence = (
            Lists(index.isin(lexicon), hashes.bounds).sums() for lexicon in self._hashes
        )
        return {
            "n_words": hashes.counts,
            "n_abusive": n_abusive,
            "n_unmistakable": n_high_confidence,
        }

    def rejects(self, counts: Columns) -> np.ndarray:
        """Return a boolean mask of the abusive texts, given the output of `count`."""
        threshold = np.maximum(self.min_share * counts["n_words"], self.min_count)
        return (counts["n_abusive"] >= threshold) | (counts["n_unmistakable"] > 0)


def fit_abuse_rule(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    max_words: int = 100_000,
    min_toxic_docs: int = 4,
    min_precision: float = 0.7,
) -> AbuseRule:
    """Fit a rule with up to `max_words` words on up to `sample_rows` rows of `labels` (`doc_id`, `toxic`).

    A word qualifies for the lexicon if it appears in at least `min_toxic_docs` toxic documents and these make up at
    least `min_precision` of the documents containing it. Thresholds are chosen to minimize misclassifications, with
    ties going to the strictest. Identical texts are deduplicated and treated as toxic if any of their labels is.
    Labels with nulls or unknown IDs are ignored. With no labels, the rule rejects nothing.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    sample = valid_labels.orderBy(xxhash64("doc_id"), desc("toxic")).limit(sample_rows)
    labelled_df = documents.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    n_docs, n_toxic = col("texts"), col("toxic")
    with scratch_tables(documents.sparkSession) as materialize:
        deduplicated_df = materialize(
            labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        batch_counts = map_batches(
            deduplicated_df,
            _count_document_frequencies,
            "word string, texts long, toxic long",
        )
        doc_frequencies = batch_counts.groupBy("word").agg(
            F.sum(n_docs).alias("texts"), F.sum(n_toxic).alias("toxic")
        )
        candidates = doc_frequencies.where(
            (n_toxic >= min_toxic_docs) & (n_toxic >= min_precision * n_docs)
        )
        lexicon = candidates.orderBy(n_toxic.desc(), "word").take(max_words)
        high_confidence = [
            row.word
            for row in lexicon
            if row.toxic >= _HIGH_CONFIDENCE_PRECISION * (row.texts + 1)
        ]
        return _tune_thresholds(
            AbuseRule([row.word for row in lexicon], high_confidence), deduplicated_df
        )


def _words(texts: pa.Array) -> Words:
    return Words.made_of(r"[\p{L}\p{M}]", pc.utf8_lower(texts)).cut_to(64)


def _count_document_frequencies(texts: pa.Array, toxic: pa.Array) -> Columns:
    words = _words(texts)
    hashes = words.hashes()
    first_in_doc = np.flatnonzero(~hashes.repeats())
    first_in_batch, word_ids = find_first_occurrences(hashes.values[first_in_doc])
    toxic_counts = np.bincount(
        word_ids, toxic.to_numpy()[hashes.owners[first_in_doc]]
    ).astype(np.int64)
    return {
        "word": words.strings(first_in_doc[first_in_batch]),
        "texts": np.bincount(word_ids),
        "toxic": toxic_counts,
    }


def _tune_thresholds(rule: AbuseRule, labelled_df: DataFrame) -> AbuseRule:
    schema = "n_words long, n_abusive long, n_unmistakable long, toxic boolean"
    table = map_batches(
        labelled_df, lambda texts, toxic: {**rule.count(texts), "toxic": toxic}, schema
    ).toArrow()
    counts = {name: table[name].to_numpy() for name in table.column_names}
    rules = (
        replace(rule, min_count=count, min_share=share)
        for count, share in product(_MIN_COUNT_GRID, _MIN_SHARE_GRID)
    )
    return min(
        rules,
        key=lambda candidate: np.count_nonzero(
            candidate.rejects(counts) != counts["toxic"]
        ),
    )
