"""Extract the main text of web pages as a maximum-scoring subsequence (Pasternack and Roth, WWW 2009).

Two logistic models are trained on labelled pages. One predicts the probability p that a block is content, and each of
its words gets the positive score p. The other predicts the probability q that a tag is inside the article region, and
the tag gets a negative score proportional to log(q). A single pass finds the span with the highest total score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.arrays import sizes_to_parent_indices
from factorlake.llm.html_examples import generate_synthetic_pages
from factorlake.llm.html_tokens import Token, tokenize_page
from factorlake.llm.kernels import Columns, map_column, map_slices
from factorlake.llm.texts import to_strings

# A token's features and label: whether a block is content, or whether a tag is inside the article region.
Example = tuple[tuple[str, ...], bool]

# Penalty, in words, for a tag with probability 1 / e of being inside the article region.
_TAG_WORDS = 10
# Added to every block's word count so that a title or a short last line can offset its tag penalties.
_BLOCK_WORDS = 6
# Blocks in the best span with a content probability below this threshold are dropped as boilerplate.
_INTERRUPTION_PENALTY = 0.5
# Log-odds are clipped to keep probabilities away from 0 and 1.
_MAX_LOG_ODDS = 15
_FIT_STEPS = 300
_L2_PENALTY = 0.05


def _features(token: Token) -> tuple[str, ...]:
    model = "tag" if token.text is None else "block"
    return (
        model,
        *(f"{model} {name}" for name in token.own),
        *(f"{model} under {name}" for name in token.context),
    )


def _extract_examples(
    tokens: Sequence[Token], is_content: Callable[[Token], bool]
) -> Iterator[Example]:
    """Yield training examples for all blocks, the tags inside the article region, and the tags that enclose it."""
    yield from (
        (_features(token), is_content(token)) for token in tokens if token.words
    )
    if content_indices := [
        index for index, token in enumerate(tokens) if token.words and is_content(token)
    ]:
        region = tokens[content_indices[0] : content_indices[-1] + 1]
        yield from ((_features(token), True) for token in region if not token.words)
        for outer_tokens in (
            reversed(tokens[: content_indices[0]]),
            tokens[content_indices[-1] + 1 :],
        ):
            depth = min(token.depth for token in region)
            for token in outer_tokens:
                if token.depth < depth and not token.words:
                    depth = token.depth
                    yield _features(token), False


def _fit_weights(counts: Mapping[Example, int]) -> dict[str, float]:
    """Fit logistic regression weights using AdaGrad with light L2 regularisation."""
    examples = sorted(counts)
    names, columns = np.unique(
        [name for features, _ in examples for name in features], return_inverse=True
    )
    rows = sizes_to_parent_indices(
        np.array([len(features) for features, _ in examples])
    )
    labels = np.array([label for _, label in examples])
    frequencies = np.array([counts[example] for example in examples])
    weights = np.zeros(len(names))
    squared_grad_sum = np.ones(len(names))
    for _ in range(_FIT_STEPS):
        errors = frequencies * (
            labels - (1 + np.tanh(np.bincount(rows, weights[columns]) / 2)) / 2
        )
        gradient = np.bincount(columns, errors[rows]) - _L2_PENALTY * weights
        squared_grad_sum += gradient**2
        weights += gradient / np.sqrt(squared_grad_sum)
    return dict(zip(names.tolist(), weights.tolist()))


def _label_page(page: str, ground_truth: str) -> Iterator[Example]:
    content_blocks = set(ground_truth.split("\n\n"))
    return _extract_examples(
        tokenize_page(page), lambda block: block.text in content_blocks
    )


@cache
def _default_examples() -> Counter[Example]:
    return Counter(
        example for page in generate_synthetic_pages() for example in _label_page(*page)
    )


@cache
def default_weights() -> dict[str, float]:
    """Return weights trained on synthetic pages with varied layouts."""
    return _fit_weights(_default_examples())


def best_stretch(scores: Iterable[float]) -> slice:
    """Find the first maximum-sum span using Kadane's algorithm. Return an empty slice if no sum is positive."""
    best_sum = 0.0
    best_span = slice(0, 0)
    running_sum = 0.0
    start = 0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, index
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            best_span = slice(start, index + 1)
    return best_span


@dataclass(frozen=True)
class Extractor:
    """Main text extraction model with one weight per feature."""

    weights: Mapping[str, float] = field(default_factory=default_weights)

    def chance(self, token: Token) -> float:
        """Return the probability that a block is content, or that a tag is inside the article region."""
        log_odds = sum(self.weights.get(name, 0.0) for name in _features(token))
        return 1 / (1 + math.exp(-min(max(log_odds, -_MAX_LOG_ODDS), _MAX_LOG_ODDS)))

    def score(self, token: Token) -> float:
        probability = self.chance(token)
        return (
            _TAG_WORDS * math.log(probability)
            if token.text is None
            else (token.words + _BLOCK_WORDS) * probability
        )

    def main_text(self, page: str) -> str:
        """Return the text of the highest-scoring span, excluding embedded ads, link lists and forms."""
        tokens = tokenize_page(page)
        best_tokens = tokens[best_stretch(map(self.score, tokens))]
        return "\n\n".join(
            token.text
            for token in best_tokens
            if token.words and self.chance(token) >= _INTERRUPTION_PENALTY
        )


def _count_examples(pages: pa.RecordBatch, start: Extractor) -> Columns:
    def is_article_content(block: Token) -> bool:
        return block.is_declared and start.chance(block) >= _INTERRUPTION_PENALTY / 10

    counts = Counter()
    for page, label in zip(to_strings(pages["html"]), pages["label"].to_pylist()):
        if label is not None:
            counts.update(_label_page(page, label))
        elif any(map(is_article_content, tokens := tokenize_page(page))):
            counts.update(_extract_examples(tokens, is_article_content))
    return {
        "features": [key[0] for key in counts],
        "label": [key[1] for key in counts],
        "n": list(counts.values()),
    }


def fit_extractor(
    pages: DataFrame, label: str | None = None, max_pages: int = 5000
) -> Extractor:
    """Train an extractor on the synthetic pages plus up to ``max_pages`` distinct ``html`` pages, sampled by hash.

    ``label`` names the column with the ground-truth main text. For unlabelled pages, the content of an ``<article>``
    with a title is used as a weak label, excluding obvious boilerplate. Other unlabelled pages are skipped.
    """
    label_col = F.col(label) if label else F.lit(None).cast("string")
    base_extractor = Extractor()
    hashed_pages = pages.select(
        "html", label_col.alias("label"), F.xxhash64("html").alias("key")
    )
    sample_keys = hashed_pages.select("key").distinct().orderBy("key").limit(max_pages)
    sample = hashed_pages.join(F.broadcast(sample_keys), "key").dropDuplicates(["key"])
    schema = "features array<string>, label boolean, n long"
    counts = map_slices(
        sample, partial(_count_examples, start=base_extractor), schema, "html"
    )
    totals = {
        (tuple(features), label): n
        for features, label, n in counts.groupBy("features", "label").sum().collect()
    }
    return Extractor(_fit_weights(_default_examples() + Counter(totals)))


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add or replace a ``text`` column with the article extracted from each full ``html`` page, without a shuffle.

    Character references are decoded, ASCII whitespace in a block is collapsed to one space, and blocks are separated by
    a blank line. Null, empty and boilerplate-only pages produce an empty string. Score ties go to the first span.
    Duplicate rows get the same text, other columns pass through, and empty input returns no rows.
    """

    def extract(column: pa.Array) -> Columns:
        return {"text": [extractor.main_text(page) for page in to_strings(column)]}

    return pages.withColumn(
        "text", map_column(extract, "text string", F.col("html"))["text"]
    )
