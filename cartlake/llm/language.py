"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

For a word seen in any language, the cost per language is its negative log frequency in that language. Out-of-vocabulary
(OOV) words use the mean cost of their longest known n-grams. The language with the lowest total cost is predicted.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    log2,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cartlake.llm.batches import Columns, map_batches, sanitize_text, with_batch_columns
from cartlake.llm.words import (
    Lists,
    Words,
    counts_to_offsets,
    find_first_occurrences,
    mix64,
)
from cartlake.operators.joins import lookup_join
from cartlake.session import settings
from cartlake.workspace import Store, pin_as_table, scratch_tables

UNDETERMINED = "und"

_LETTER_PATTERN = r"[\p{L}\p{M}]"
# Scripts written without spaces produce arbitrarily long runs of letters, which are split into multiple words.
_MAX_WORD_BYTES = 48
_MAX_LANGUAGES = 5_000
# Every step is materialized as a table, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class LanguageModel:
    """Per-language word and n-gram costs. Both tables stay distributed and are not pruned."""

    languages: list[str]
    """Sorted by amount of training text, descending. All `costs` arrays use the same order."""
    words: DataFrame
    """One row per `word`, with its `count` across all languages and its `costs`."""
    grams: DataFrame
    """One row per `gram`, with its `costs`."""
    longest_gram: int


def train_language_model(
    labelled_docs: DataFrame, max_ngram_size: int = 5, unseen_pseudocount: float = 0.1
) -> LanguageModel:
    """Train a model from word and n-gram counts of `text` per `lang`. Rows missing either value are ignored.

    A word or n-gram unseen in a language is treated as `unseen_pseudocount` occurrences in the largest language. Using
    the same penalty for all languages keeps unknown words from favouring those with little training text.
    """
    training_data = labelled_docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text()
    )
    with scratch_tables(labelled_docs.sparkSession) as materialize, settings(
        labelled_docs.sparkSession, _SHUFFLE_CLEANUP_CONF
    ):
        partial_counts = map_batches(
            training_data, _count_words, "lang string, word string, count long"
        )
        word_counts = materialize(
            partial_counts.groupBy("word", "lang").agg(F.sum("count").alias("count"))
        )
        totals = _compute_language_totals(word_counts, max_ngram_size)
        languages = list(totals)

        word_costs = _with_costs(
            word_counts.withColumn("size", lit(0)), "word", totals, unseen_pseudocount
        )
        ngrams = _explode_ngrams(word_counts, max_ngram_size)
        ngram_counts = ngrams.groupBy("gram", "size", "lang").agg(
            F.sum("count").alias("count")
        )
        ngram_costs = _with_costs(
            ngram_counts, "gram", totals, unseen_pseudocount
        ).drop("count")
        return LanguageModel(
            languages,
            pin_as_table(word_costs),
            pin_as_table(ngram_costs),
            max_ngram_size,
        )


def identify_languages(
    documents: DataFrame, model: LanguageModel, max_broadcast_values: int = 2_000_000
) -> DataFrame:
    """Predict the language of each row's full `text`, returning `doc_id`, `lang_pred` and a `score` from 0 to 1.

    The score is the predicted language's per-word likelihood, normalized over all languages. The result is `und` with
    score 0 if the text is null or has no letters, or if the model has no languages. Ties go to the language with more
    training text, then by name. Rows are scored independently, regardless of `doc_id`; other columns are ignored.

    The most frequent words are scored during the scan, using a broadcast table of at most `max_broadcast_values`
    numbers. All other words are joined with the model's tables, so the limit does not affect the results.
    """
    spark = documents.sparkSession
    n_languages = len(model.languages)
    if not n_languages:
        return documents.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    is_common = _is_common(model, max_broadcast_values // (n_languages + 1))
    broadcast_costs = spark.sparkContext.broadcast(
        _CommonWordCosts(model.words.where(is_common), n_languages)
    )

    texts = documents.select(
        "doc_id", "text", sanitize_text().rlike(r"\p{L}").alias("has_letter")
    )
    schema = "n_words long, costs array<double>, rare array<string>"
    partial_scores = with_batch_columns(
        texts, lambda batch: broadcast_costs.value.score(batch), schema, sanitize_text()
    )
    partial_scores = pin_as_table(
        partial_scores.drop("text").withColumn("row", monotonically_increasing_id())
    )

    with scratch_tables(spark) as materialize, settings(spark, _SHUFFLE_CLEANUP_CONF):
        rare_words = partial_scores.select("row", explode("rare").alias("word"))
        vocab_costs = materialize(
            rare_words.select("word")
            .distinct()
            .join(model.words.where(~is_common), "word", "left")
        )
        backoff_costs = materialize(
            _compute_backoff_costs(
                vocab_costs.where(isnull("costs")).select("word"), model, materialize
            )
        )
        rare_word_costs = lookup_join(
            rare_words,
            backoff_costs.union(vocab_costs.select("word", "costs").dropna()),
            "word",
            "inner",
        )
        cost_sums = array(*(F.sum(col("costs")[i]) for i in range(n_languages))).alias(
            "extra"
        )
        rare_totals = pin_as_table(rare_word_costs.groupBy("row").agg(cost_sums))
    costs = coalesce(
        zip_with("costs", "extra", lambda common, rare: common + rare), "costs"
    )
    totals = (
        partial_scores.join(rare_totals, "row", "left")
        .withColumn("costs", costs)
        .withColumn("best", array_min("costs"))
    )

    predicted_language = element_at(
        lit(model.languages), array_position("costs", col("best")).cast("int")
    )
    likelihoods = transform(
        "costs", lambda cost: exp((col("best") - cost) / col("n_words"))
    )
    likelihood_sum = aggregate(
        likelihoods, lit(0.0), lambda total, likelihood: total + likelihood
    )
    has_words = col("has_letter") & (col("n_words") > 0)
    return totals.select(
        "doc_id",
        when(has_words, predicted_language).otherwise(UNDETERMINED).alias("lang_pred"),
        when(has_words, F.round(1 / likelihood_sum, 6)).otherwise(0.0).alias("score"),
    )


class _CommonWordCosts:
    """In-memory cost lookup for a model's most frequent words, keyed by word hash."""

    def __init__(self, common_words: DataFrame, languages: int) -> None:
        def hash_words(words: pa.Array, costs: pa.Array) -> Columns:
            return {
                "hash": Words.between_spaces(words).hashes().values.view(np.int64),
                "costs": costs,
            }

        table = map_batches(
            common_words.select("word", "costs"),
            hash_words,
            "hash long, costs array<float>",
        ).toArrow()
        self._hashes = table["hash"].to_numpy().view(np.uint64)
        costs = (
            table["costs"].combine_chunks().flatten().to_numpy().reshape(-1, languages)
        )
        # The trailing column of zeros handles lookup misses (index -1).
        self._costs = np.ascontiguousarray(np.pad(costs, ((0, 1), (0, 0))).T)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._hashes)

    def score(self, texts: pa.Array) -> Columns:
        """Return each text's word count, the summed `costs` of its common words, and its `rare` words."""
        words = _words(texts)
        hashes = words.hashes()
        vocab_indices = self._index.get_indexer(hashes.values)
        row_indices = hashes.owners
        cost_sums = np.stack(
            [
                np.bincount(row_indices, costs[vocab_indices], len(texts))
                for costs in self._costs
            ],
            axis=1,
        )
        rare_indices = Lists(np.arange(len(vocab_indices)), hashes.bounds).where(
            vocab_indices < 0
        )
        return {
            "n_words": hashes.counts,
            "costs": Lists(
                cost_sums.ravel(),
                counts_to_offsets(np.full(len(texts), len(self._costs))),
            ).to_arrow(),
            "rare": pa.ListArray.from_arrays(
                pa.array(rare_indices.bounds, pa.int32()),
                words.strings(rare_indices.values),
            ),
        }


def _is_common(model: LanguageModel, max_words: int) -> Column:
    """Build a predicate that selects at most `max_words` of the model's most frequent words."""
    bucket = floor(8 * log2("count"))
    histogram = sorted(model.words.groupBy(bucket).count().collect(), reverse=True)
    cumulative_counts = np.cumsum([n_words for _, n_words in histogram])
    return bucket.isin(
        [
            value
            for (value, _), n_words in zip(histogram, cumulative_counts)
            if n_words <= max_words
        ]
    )


def _words(texts: pa.Array) -> Words:
    return Words.made_of(_LETTER_PATTERN, pc.utf8_lower(texts)).cut_to(_MAX_WORD_BYTES)


def _count_words(languages: pa.Array, texts: pa.Array) -> Columns:
    words = _words(texts)
    hashes = words.hashes()
    salts = np.repeat(
        mix64(languages.dictionary_encode().indices.to_numpy()), hashes.counts
    )
    first_indices, group_ids = find_first_occurrences(hashes.values + salts)
    return {
        "lang": languages.take(hashes.owners[first_indices]),
        "word": words.strings(first_indices),
        "count": np.bincount(group_ids),
    }


def _get_ngram_start_range(size: Column | int) -> tuple[Column, Column]:
    """Return the first and last n-gram start positions in a space-padded word, excluding space-only unigrams."""
    margin = (lit(size) == 1).cast("int")
    return 1 + margin, length("word") + 3 - size - margin


def _explode_ngrams(words: DataFrame, max_ngram_size: int) -> DataFrame:
    """Explode each `word` into one row per character n-gram (`gram`), for every `size` up to `max_ngram_size`."""
    with_sizes = words.withColumn(
        "size",
        explode(sequence(lit(1), least(lit(max_ngram_size), length("word") + 2))),
    )
    with_starts = with_sizes.withColumn(
        "start", explode(sequence(*_get_ngram_start_range(col("size"))))
    )
    padded = concat(lit(" "), "word", lit(" "))
    return with_starts.withColumn("gram", substring(padded, col("start"), col("size")))


def _compute_language_totals(
    word_counts: DataFrame, max_ngram_size: int
) -> dict[str, list[int]]:
    """Return each language's word count followed by its n-gram count per size, largest language first."""
    start_ranges = (
        _get_ngram_start_range(size) for size in range(1, max_ngram_size + 1)
    )
    ngram_totals = (
        F.sum(col("count") * greatest(last - first + 1, lit(0)))
        for first, last in start_ranges
    )
    totals = (
        word_counts.groupBy("lang")
        .agg(array(F.sum("count"), *ngram_totals))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(totals) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {_MAX_LANGUAGES} values, so it is not a column of languages"
        )
    return dict(sorted(totals, key=lambda row: (-row[1][0], row[0])))


def _with_costs(
    counts: DataFrame,
    term_col: str,
    totals: dict[str, list[int]],
    unseen_pseudocount: float,
) -> DataFrame:
    """Convert per-language counts to one row of `costs` per word or n-gram; `size` selects the denominator."""
    by_language = map_from_entries(collect_list(struct("lang", "count"))).alias(
        "counts"
    )
    terms = counts.groupBy(term_col, "size").agg(
        F.sum("count").alias("count"), by_language
    )
    denominators = [
        lit([float(total) for total in lang_totals])[col("size")]
        for lang_totals in totals.values()
    ]
    unseen_freq = (
        unseen_pseudocount
        / lit([float(max(column)) for column in zip(*totals.values())])[col("size")]
    )
    frequencies = (
        coalesce(col("counts")[language] / total, unseen_freq)
        for language, total in zip(totals, denominators)
    )
    return terms.select(
        term_col,
        "count",
        array(*(-log(f) for f in frequencies)).cast("array<float>").alias("costs"),
    )


def _compute_backoff_costs(
    oov_words: DataFrame, model: LanguageModel, materialize: Store
) -> DataFrame:
    """Average the `costs` of each OOV word's longest known n-grams. Words with no known n-gram are dropped.

    Nearly every word has a known n-gram of the maximum size, so shorter n-grams are only looked up for the rest.
    """
    mean_costs = array(
        *(avg(col("costs")[i]) for i in range(len(model.languages)))
    ).alias("costs")
    is_longest = length("gram") == model.longest_gram

    def average_costs_by_size(words: DataFrame, ngram_filter: Column) -> DataFrame:
        ngrams = _explode_ngrams(words, model.longest_gram).where(ngram_filter)
        return (
            lookup_join(ngrams, model.grams.where(ngram_filter), "gram", "inner")
            .groupBy("word", "size")
            .agg(mean_costs)
        )

    longest_ngram_costs = materialize(
        average_costs_by_size(oov_words, is_longest).drop("size")
    )
    shorter_ngram_costs = average_costs_by_size(
        oov_words.join(longest_ngram_costs, "word", "left_anti"), ~is_longest
    )
    return longest_ngram_costs.union(
        shorter_ngram_costs.groupBy("word").agg(max_by("costs", "size"))
    )
