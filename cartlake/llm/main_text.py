"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

A word's score is the probability that it is content, given its context. A tag's score is the corresponding log
probability, which is negative: near zero within an article, but enough to offset several words in a menu. A single pass
then finds the contiguous region with the highest sum. The probabilities are estimated from labelled pages.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from cartlake.llm.batches import (
    Columns,
    rows_to_columns,
    map_batches,
    sanitize_text,
    with_batch_columns,
)
from cartlake.llm.page_tokens import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Token,
    count_words,
    tokenize,
)

_INSIDE = "inside"
_OUTSIDE = "outside"
_UNMARKED = "unmarked"

# Element kinds with their own weights. Other block elements default to `box`, and everything else to `inline`.
_TAG_KINDS = {
    **dict.fromkeys(["p", "br", "blockquote", "pre"], "paragraph"),
    **dict.fromkeys(HEADING_TAGS, "heading"),
    **dict.fromkeys(["ul", "ol", "li", "dl", "dt", "dd"], "list"),
    **dict.fromkeys(["table", "caption", "tr", "th", "td"], "table"),
    **dict.fromkeys(["figure", "figcaption", "img"], "figure"),
    "a": "link",
}

# Prior content probabilities per element kind, as (word, tag), for pages without article markup.
_PRIORS = {
    "paragraph": (0.9, 0.85),
    "heading": (0.8, 0.7),
    "inline": (0.6, 0.7),
    "figure": (0.5, 0.5),
    "table": (0.5, 0.5),
    "list": (0.5, 0.4),
    "link": (0.15, 0.4),
    "box": (0.5, 0.05),
    "furniture": (0.001, 0.3),
}
_NEARLY_ALWAYS, _NEARLY_NEVER = 0.999, 0.001
# Tokens from the same site are highly correlated, so the priors keep a minimum weight regardless of sample size.
_PRIOR_TOKENS, _PRIOR_SHARE = 20, 0.2

Feature = tuple[bool, str, str]
"""Whether a token is text, its location relative to the marked article, and its element kind."""


@dataclass(frozen=True)
class TokenWeights:
    """Content and total token counts per feature. Features without counts fall back to the priors."""

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)

    def scores(self) -> dict[Feature, float]:
        """Return the per-word or per-tag score for every feature."""
        locations = _INSIDE, _OUTSIDE, _UNMARKED
        features = (
            (is_text, location, kind)
            for is_text in (True, False)
            for location in locations
            for kind in _PRIORS
        )
        return {feature: self._score(feature) for feature in features}

    def _score(self, feature: Feature) -> float:
        is_text, location, kind = feature
        if location == _UNMARKED or is_text and kind == "furniture":
            prior = _PRIORS[kind][not is_text]
        else:
            prior = _NEARLY_ALWAYS if location == _INSIDE else _NEARLY_NEVER
        content_count, total_count = self.counts.get(feature, (0, 0))
        prior_strength = _PRIOR_TOKENS + total_count * _PRIOR_SHARE / (1 - _PRIOR_SHARE)
        probability = (content_count + prior_strength * prior) / (
            total_count + prior_strength
        )
        return probability if is_text else math.log(probability)


def label_by_markup(pages: DataFrame, sample_size: int = 2_000) -> DataFrame:
    """Generate weak labels: the `html` and `main_text` of pages whose markup identifies the article.

    Only the `sample_size` distinct pages with the lowest hashes are considered, which caps the training set size.
    """

    def label_batch(batch: pa.Array) -> Columns:
        article_tokens = (
            [token for token in tokenize(html)[0] if token[0].in_article]
            for html in batch.to_pylist()
        )
        return {"html": batch, "main_text": list(map(_tokens_to_text, article_tokens))}

    htmls = pages.select(sanitize_text("html").alias("html"))
    lowest_hashes = (
        htmls.select(xxhash64("html").alias("hash"))
        .distinct()
        .orderBy("hash")
        .limit(sample_size)
    )
    sample = htmls.where(
        xxhash64("html") <= lit(lowest_hashes.agg(F.max("hash")).first()[0])
    ).distinct()
    repartitioned = sample.repartition(
        pages.sparkSession.sparkContext.defaultParallelism
    )
    return map_batches(
        repartitioned, label_batch, "html string, main_text string"
    ).where(col("main_text") != "")


def fit_token_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Count how often each feature is content, given pages with `html` and `main_text` (one block per line).

    Pages with article markup are counted a second time with it ignored, to train the weights for unmarked pages.
    """

    def count_features(htmls: pa.Array, main_texts: pa.Array) -> Columns:
        content_counts = Counter()
        total_counts = Counter()
        for page in zip(htmls.to_pylist(), main_texts.to_pylist()):
            for feature, n_tokens, is_content in _iter_labelled_features(*page):
                content_counts[feature] += n_tokens * is_content
                total_counts[feature] += n_tokens
        rows = [
            (*feature, content_counts[feature], n_tokens)
            for feature, n_tokens in total_counts.items()
        ]
        return rows_to_columns(rows, "is_text", "place", "kind", "content", "seen")

    pages = labelled_pages.select(sanitize_text("html"), sanitize_text("main_text"))
    counts = map_batches(
        pages,
        count_features,
        "is_text boolean, place string, kind string, content long, seen long",
    )
    totals = counts.groupBy("is_text", "place", "kind").sum("content", "seen").collect()
    return TokenWeights({tuple(row[:3]): tuple(row[3:]) for row in totals})


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Extract the main `text` from each row's full `html`, replacing any existing `text` column.

    The result is the highest-scoring region with boilerplate removed, one block per line, with character references
    decoded and whitespace collapsed to single spaces. It is empty for null HTML and for boilerplate-only pages.
    Ties go to the first region. Rows are processed independently, regardless of their IDs.
    """
    scores = weights.scores()

    def extract_batch(batch: pa.Array) -> Columns:
        return {
            "text": [_extract_page_text(html, scores) for html in batch.to_pylist()]
        }

    return with_batch_columns(
        pages, extract_batch, "text string", sanitize_text("html")
    )


def find_best_region(scores: Iterable[float]) -> slice:
    """Find the first maximum-sum subarray with Kadane's algorithm. Return an empty slice if no score is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = position + 1, 0.0
        elif running_sum > best_sum:
            best_region = slice(start, position + 1)
            best_sum = running_sum
    return best_region


def _extract_page_text(html: str, scores: Mapping[Feature, float]) -> str:
    tokens, has_article = tokenize(html)
    return _tokens_to_text(
        tokens[
            find_best_region(
                scores[_get_token_feature(token, has_article)] * _get_token_size(token)
                for token in tokens
            )
        ]
    )


def _get_token_size(token: Token) -> int:
    """Return a token's score multiplier. Boilerplate is never output, so its text always counts as one word."""
    element, text = token
    return 1 if text is None or element.is_furniture else count_words(text)


def _get_token_feature(token: Token, use_article_markup: bool) -> Feature:
    element, text = token
    tag = (
        element.name if text is None else "a" if element.in_link else element.block.name
    )
    kind = (
        "furniture"
        if element.is_furniture
        else _TAG_KINDS.get(tag, "box" if tag in BLOCK_TAGS else "inline")
    )
    # An element's own tags belong to its parent, but tags between the parts of an article must not split it.
    in_article = (
        element.is_part or (element.parent if text is None else element).in_article
    )
    return (
        text is not None,
        (_INSIDE if in_article else _OUTSIDE) if use_article_markup else _UNMARKED,
        kind,
    )


def _iter_blocks(tokens: list[Token]) -> Iterator[tuple[str, list[int]]]:
    """Yield the text and token positions of each non-empty block."""
    blocks = [[]]
    for position, (element, text) in enumerate(tokens):
        if (
            text is None
            and element.name in BLOCK_TAGS
            and not element.parent.is_furniture
        ):
            blocks.append([])
        elif text is not None and not element.is_furniture:
            blocks[-1].append(position)
    for block in filter(None, blocks):
        if words := "".join(tokens[position][1] for position in block).split():
            yield " ".join(words), block


def _tokens_to_text(tokens: list[Token]) -> str:
    return "\n".join(text for text, _ in _iter_blocks(tokens))


def _iter_labelled_features(
    html: str, main_text: str
) -> Iterator[tuple[Feature, int, bool]]:
    tokens, has_article = tokenize(html)
    content_lines = {" ".join(line.split()) for line in main_text.split("\n")}
    content_positions = {
        position
        for text, block in _iter_blocks(tokens)
        if text in content_lines
        for position in block
    }
    region = range(min(content_positions, default=0), max(content_positions, default=0))
    for use_article_markup in {has_article, False}:
        for position, token in enumerate(tokens):
            is_text, location, _ = feature = _get_token_feature(
                token, use_article_markup
            )
            # Tags between the article boundary and its first or last word also count as content.
            is_content = (
                position in content_positions
                if is_text
                else position in region
                or location == _INSIDE
                and bool(content_positions)
            )
            yield feature, _get_token_size(token), is_content
