"""Text quality filters based on the fertility of public tokenizers.

Prose in a given language has a stable characters-per-token ratio, little byte fallback and high token entropy.
Encoded data, leftover markup, mojibake and keyword stuffing are outliers on at least one of these metrics.
Normal ranges vary widely by language, so outlier bands are derived from the corpus, per language and script.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    size,
    struct,
    when,
)

from cartlake.llm.batches import Columns, sanitize_text, with_batch_columns
from cartlake.llm.byte_pairs import BytePairs
from cartlake.llm.words import (
    Lists,
    Utf8,
    Words,
    counts_to_offsets,
    character_classes,
    count_interval_coverage,
    find_first_occurrences,
    concat_ranges,
    hash_shingles,
)
from cartlake.operators.joins import lookup_join
from cartlake.workspace import pin_as_table

SCRIPTS = (
    *(
        "Latin",
        "Cyrillic",
        "Greek",
        "Armenian",
        "Georgian",
        "Hebrew",
        "Arabic",
        "Ethiopic",
    ),
    *(
        "Devanagari",
        "Bengali",
        "Gurmukhi",
        "Gujarati",
        "Tamil",
        "Telugu",
        "Kannada",
        "Malayalam",
        "Sinhala",
    ),
    *(
        "Thai",
        "Lao",
        "Khmer",
        "Myanmar",
        "Tibetan",
        "Han",
        "Hiragana",
        "Katakana",
        "Hangul",
    ),
)
MIN_WORDS = 50

_SCRIPT_NAMES = np.array(["None", "Other", *SCRIPTS])
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MAX_WORD_BYTES = 1024
_MOST_REMEMBERED_WORDS = 1 << 19
# The entropy of prose grows with its length up to about this many tokens.
_SATURATING_TOKENS = 256
_BINS_PER_UNIT = 200

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string,
    chars_per_token double, letters_per_token double, chars_per_piece double, byte_fallback_share double,
    token_entropy double, entropy_ratio double"""


@dataclass(frozen=True)
class OutlierBand:
    """Accepted range for a metric: up to `spread` times the interquartile range (IQR) beyond the peer quartiles.

    `below` and `above` are minimum margins that apply however small the IQR is; None leaves that side unbounded.
    `floor` is an absolute lower bound for every language, and applies even when the peer group is too small.
    """

    measure: str
    below: float | None
    above: float | None
    floor: float = 0.0
    spread: float = 3.0


OUTLIER_BANDS = (
    OutlierBand("chars_per_token", below=0.4, above=0.8),
    OutlierBand("letters_per_token", below=0.4, above=None),
    OutlierBand("chars_per_piece", below=0.4, above=0.8),
    OutlierBand("byte_fallback_share", below=None, above=0.15),
    OutlierBand("entropy_ratio", below=0.1, above=None, floor=0.5, spread=1.5),
)


class Vocabularies:
    """A byte-level BPE tokenizer (producing tokens) and a SentencePiece model with byte fallback (producing pieces)."""

    def __init__(self, bpe_tokenizer: BytePairs, sentencepiece_model: bytes) -> None:
        self._byte_pairs = bpe_tokenizer
        self._piece_model = sentencepiece_model
        self._forget()

    def __reduce__(self) -> tuple:
        return Vocabularies, (self._byte_pairs, self._piece_model)

    @cached_property
    def _pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._piece_model)

    @cached_property
    def _is_byte(self) -> np.ndarray:
        return np.array(
            [self._pieces.is_byte(piece_id) for piece_id in range(len(self._pieces))]
        )

    def tokenize(self, words: Words) -> tuple[Lists, np.ndarray, np.ndarray]:
        """Return the token ids, piece count and byte-fallback count for each text.

        Every word is tokenized as if it had a leading space. Neither tokenizer merges across word boundaries, so
        results can be cached per word.
        """
        hashes = words.hashes()
        cache_idx = self._entries(words, hashes.values)
        tokens = self._tokens.take(cache_idx)
        piece_counts, fallback_counts = (
            Lists(counts[cache_idx], hashes.bounds).sums()
            for counts in self._piece_counts
        )
        return (
            Lists(tokens.values, tokens.bounds[hashes.bounds]),
            piece_counts,
            fallback_counts,
        )

    def _entries(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        if len(self._known) > _MOST_REMEMBERED_WORDS:
            self._forget()
        cache_idx = self._known.get_indexer(hashes)
        misses = np.flatnonzero(cache_idx < 0)
        first_idx, codes = find_first_occurrences(hashes[misses])
        cache_idx[misses] = len(self._known) + codes
        if len(misses):
            self._remember(
                hashes[misses[first_idx]], words.strings(misses[first_idx]).to_pylist()
            )
        return cache_idx

    def _remember(self, hashes: np.ndarray, words: list[str]) -> None:
        tokens = _flatten_lists(
            [self._byte_pairs.encoding.encode_ordinary(" " + word) for word in words]
        )
        pieces = _flatten_lists(self._pieces.encode(words, num_threads=1))
        fallback_counts = Lists(self._is_byte[pieces.values], pieces.bounds).sums()
        self._known = pd.Index(np.append(self._known.to_numpy(), hashes))
        self._piece_counts = np.append(
            self._piece_counts,
            np.array([pieces.counts, fallback_counts], np.int32),
            axis=1,
        )
        offsets = np.append(
            self._tokens.bounds, len(self._tokens.values) + tokens.bounds[1:]
        )
        self._tokens = Lists(np.append(self._tokens.values, tokens.values), offsets)

    def _forget(self) -> None:
        self._known = pd.Index([], dtype=np.uint64)
        self._tokens, self._piece_counts = _flatten_lists([]), np.zeros(
            (2, 0), np.int32
        )


def add_text_metrics(documents: DataFrame, tokenizers: Vocabularies) -> DataFrame:
    """Add metrics computed over each row's full `text`, replacing any existing columns with the same names.

    - `n_words`, split on ASCII whitespace, and `word_chars`, the number of code points in those words.
    - `n_symbols`, the count of `#*$%&|<>`; `n_dup_lines`, non-blank lines that duplicate an earlier line; and
      `n_repeat_words`, words covered by a trigram that occurs more than once in the text.
    - `script`, the script with the most letters: one of `SCRIPTS`, `Other`, or `None` if there are no letters.
    - `chars_per_token`, `letters_per_token`, `chars_per_piece` and the `byte_fallback_share` of the pieces.
    - `token_entropy` in bits, and `entropy_ratio`, the entropy relative to what a text of that length can reach.

    Null text is treated as empty and gets 0 for every numeric metric.
    """
    broadcast_tokenizers = documents.sparkSession.sparkContext.broadcast(tokenizers)

    def compute_metrics(texts: pa.Array) -> Columns:
        words = Words.between_spaces(texts)
        counts = _compute_basic_counts(texts, words)
        tokens, piece_counts, fallback_counts = broadcast_tokenizers.value.tokenize(
            words.cut_to(_MAX_WORD_BYTES)
        )
        entropy = _compute_token_entropy(tokens)
        letter_counts = _count_letters_by_script(words.utf8)
        return counts | {
            "script": _SCRIPT_NAMES[letter_counts.argmax(axis=1)],
            "chars_per_token": counts["word_chars"] / np.maximum(tokens.counts, 1),
            "letters_per_token": letter_counts.sum(axis=1)
            / np.maximum(tokens.counts, 1),
            "chars_per_piece": counts["word_chars"] / np.maximum(piece_counts, 1),
            "byte_fallback_share": fallback_counts / np.maximum(piece_counts, 1),
            "token_entropy": entropy,
            "entropy_ratio": entropy
            / np.log2(np.clip(tokens.counts, 2, _SATURATING_TOKENS)),
        }

    return with_batch_columns(
        documents, compute_metrics, _METRICS_SCHEMA, sanitize_text()
    )


def apply_fertility_rules(
    documents: DataFrame,
    tokenizers: Vocabularies,
    bands: Sequence[OutlierBand] = OUTLIER_BANDS,
    min_peers: int = 30,
) -> DataFrame:
    """Return `doc_id`, `lang`, the text metrics, `base_failed`, `kept` and `failed_bands` for each row.

    A text fails the base rules if it is null or empty, has fewer than 50 words, or has more than half of its words
    in repeated trigrams. The remaining texts are compared with peers that also pass: those with the same `lang` and
    script, falling back to script alone if the language is null or has fewer than `min_peers` texts. Rows are
    evaluated and counted individually, without deduplicating by `doc_id`. Other columns are ignored, and empty
    input gives an empty result.
    """
    metrics_df = add_text_metrics(
        documents.select("doc_id", col("lang").cast("string"), "text"), tokenizers
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        2 * col("n_repeat_words") > col("n_words")
    )
    metrics_df = pin_as_table(
        metrics_df.drop("text").withColumn("base_failed", base_failed)
    )
    quartiles = pin_as_table(
        compute_peer_quartiles(metrics_df.where(~col("base_failed")), bands, min_peers)
    )

    script_quartiles = quartiles.where(isnull("lang")).select(
        "script", col("quartiles").alias("of_script")
    )
    joined_df = lookup_join(
        lookup_join(metrics_df, quartiles, ["script", "lang"]),
        script_quartiles,
        "script",
    )
    peer_quartiles = coalesce("quartiles", "of_script")
    failed_bands = array_compact(
        array(
            *(
                when(_is_outside_band(band, peer_quartiles[band.measure]), band.measure)
                for band in bands
            )
        )
    )
    is_kept = ~col("base_failed") & (size(failed_bands) == 0)
    return joined_df.select(
        *metrics_df.columns,
        is_kept.alias("kept"),
        array_join(failed_bands, ",").alias("failed_bands"),
    )


def compute_peer_quartiles(
    metrics_df: DataFrame, bands: Sequence[OutlierBand], min_peers: int
) -> DataFrame:
    """Compute the `quartiles` of each metric per `script` and `lang`; a null `lang` is the script-level rollup.

    Values are first rounded down into narrow bins, so each task shuffles one small histogram per language and metric
    regardless of its row count, while the quartiles still cover all rows. Groups smaller than `min_peers` are dropped.
    """

    def build_quartiles_expr(metric: str) -> Column:
        order_clause = f"WITHIN GROUP (ORDER BY floor({metric} * {_BINS_PER_UNIT}))"
        q1, q3 = (
            expr(f"percentile_disc({quantile}) {order_clause}") / _BINS_PER_UNIT
            for quantile in (0.25, 0.75)
        )
        return struct(q1.alias("low"), q3.alias("high")).alias(metric)

    metric_names = dict.fromkeys(band.measure for band in bands)
    exploded_df = metrics_df.withColumn(
        "lang", explode(array_distinct(array("lang", lit(None))))
    )
    peer_groups = exploded_df.groupBy("script", "lang")
    stats_df = peer_groups.agg(
        count("*").alias("peers"),
        struct(*map(build_quartiles_expr, metric_names)).alias("quartiles"),
    )
    return stats_df.where(col("peers") >= min_peers).drop("peers")


def _is_outside_band(band: OutlierBand, quartiles: Column) -> Column:
    value = col(band.measure)
    iqr_margin = band.spread * (quartiles["high"] - quartiles["low"])
    is_outlier = value < band.floor
    if band.below is not None:
        is_outlier |= value < quartiles["low"] - greatest(iqr_margin, lit(band.below))
    if band.above is not None:
        is_outlier |= value > quartiles["high"] + greatest(iqr_margin, lit(band.above))
    return is_outlier


def _compute_basic_counts(texts: pa.Array, words: Words) -> dict[str, Sequence]:
    utf8, hashes = words.utf8, words.hashes()
    trigrams = hash_shingles(hashes, 3)
    repeat_starts = concat_ranges(hashes.bounds[:-1], trigrams.counts)[
        trigrams.repeats(first_too=True)
    ]
    lines_per_text = (
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return {
        "n_words": hashes.counts,
        "word_chars": Lists(words.stops - words.starts, hashes.bounds).sums()
        - utf8.count(~utf8.starts_character()),
        "n_symbols": utf8.count(np.take(_IS_SYMBOL, utf8.data)),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": Lists(
            count_interval_coverage(
                repeat_starts, repeat_starts + 3, len(hashes.values)
            )
            > 0,
            hashes.bounds,
        ).sums(),
    }


def _count_letters_by_script(utf8: Utf8) -> np.ndarray:
    scripts = utf8.classify(
        character_classes(r"\p{L}", *(rf"\p{{Script={name}}}" for name in SCRIPTS))
    )
    scripts_per_text = Lists(scripts * utf8.starts_character(), utf8.bounds)
    letter_counts = np.array(
        [
            np.bincount(script_ids, minlength=len(_SCRIPT_NAMES))
            for script_ids in scripts_per_text
        ]
    )
    letter_counts[:, 0] = 0
    return letter_counts


def _compute_token_entropy(tokens: Lists) -> np.ndarray:
    packed_keys, counts = np.unique(
        tokens.owners << 32 | tokens.values, return_counts=True
    )
    probabilities = counts / tokens.counts[packed_keys >> 32]
    return np.bincount(
        packed_keys >> 32, -probabilities * np.log2(probabilities), len(tokens)
    ).astype(float)


def _flatten_lists(lists: list[list[int]]) -> Lists:
    return Lists(
        np.fromiter(chain.from_iterable(lists), np.int32),
        counts_to_offsets(list(map(len, lists))),
    )
