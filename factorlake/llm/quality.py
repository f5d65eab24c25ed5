"""Quality filtering: a conditional random field (CRF) labels content lines, and texts are filtered by content share."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.llm.arrays import (
    interval_mask,
    first_occurrence_mask,
    factorize_rows,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    mix_hash64,
    sums,
)
from factorlake.llm.html_tokens import tokenize_page
from factorlake.llm.kernels import (
    Columns,
    lists,
    numbers,
    map_column,
    map_slices,
    with_fields,
)
from factorlake.llm.line_crf import LineModel, fit_line_model
from factorlake.llm.texts import Texts, Words, to_strings
from factorlake.operators.latest import dedupe_latest

SYMBOL_CHARS = "#*$%&|<>"
REPEAT_WINDOW = 5
# Words common in menus, notices and footers, in English, German, French and Spanish.
BOILERPLATE_WORDS = (
    "accept advertisement back cart click comments contact cookie cookies copyright faq follow home login logout "
    "menu navigation newsletter next policy powered previous privacy register reserved rights search settings share "
    "sign sitemap skip sponsored subscribe terms top unsubscribe anmelden datenschutz impressum startseite vorbehalten "
    "accueil confidentialité connexion réservés inicio privacidad reservados"
).split()

# Line features, all in [0, 1], and their prior weights before training.
_PRIOR_WEIGHTS = {
    "line": 2.0,
    "sentence_end": 1.0,
    "short": -0.5,
    "symbols": -6.0,
    "capitals": -3.0,
    "digits": -2.0,
    "punctuation": -3.0,
    "stutter": -5.0,
    "repeated_words": -2.0,
    "repeated_line": -2.0,
    "fragment": -1.0,
    "fragment_at_edge": -1.0,
    "furniture_words": -8.0,
    "copyright_sign": -4.0,
}
DEFAULT_MODEL = LineModel(
    np.array(list(_PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

_OTHER, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE, _CONTINUATION = range(8)
_QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, line_is_content array<boolean>"
)
# Lines per training sequence, and maximum lines per excerpt. Sequences are built by concatenating excerpts.
_SEQUENCE_LINES, _EXCERPT_LINES = 16, 6


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for word count, percentage of repeated words, and share of characters in content lines."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


def _build_byte_classes() -> np.ndarray:
    classes = np.full(256, _OTHER)
    class_chars = (
        ascii_lowercase,
        ascii_uppercase,
        digits,
        punctuation,
        SYMBOL_CHARS,
        " \t\n\v\f\r",
    )
    for byte_class, characters in enumerate(class_chars, _LOWER):
        classes[list(characters.encode())] = byte_class
    classes[0x80:0xC0] = _CONTINUATION
    return classes


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    ngrams, counts = words.shingles(REPEAT_WINDOW)
    ngram_ids = factorize_rows(
        np.column_stack((sizes_to_parent_indices(counts).astype(np.int32), ngrams))
    )
    starts = concat_ranges(words.offsets[:-1], counts)[
        np.bincount(ngram_ids)[ngram_ids] > 1
    ]
    return interval_mask(starts, starts + REPEAT_WINDOW, len(words.ids))


class _LineBatch:
    """Statistics for the non-blank lines in a batch. Text ``i`` spans lines ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, column: pa.Array) -> None:
        texts = Texts.of(column)
        words = texts.words()
        lines = texts.split(texts.data != ord("\n"))
        first_word = np.searchsorted(words.starts, lines.starts)
        has_words = np.diff(first_word, append=len(words.ids)) > 0
        word_offsets = np.append(first_word[has_words], len(words.ids))
        self.offsets = sizes_to_offsets(has_words)[lines.offsets]
        self.words = np.diff(word_offsets)
        self.repeat_words = sums(_repeated_ngram_mask(words), word_offsets)
        self.repeated = ~first_occurrence_mask(
            factorize_rows(
                np.column_stack((sizes_to_parent_indices(lines.counts), lines.ids))[
                    has_words
                ]
            )
        )

        # Only whitespace separates non-blank lines, so it does not matter which line those bytes are assigned to.
        byte_to_line = sizes_to_parent_indices(
            np.diff(lines.starts[has_words], prepend=0, append=len(texts.data))
        )
        class_counts = np.bincount(
            8 * byte_to_line + _build_byte_classes()[texts.data],
            minlength=8 * len(word_offsets),
        )
        self.classes = class_counts.reshape(-1, 8)[1:].T
        self.chars = self.classes[:_SPACE].sum(axis=0)
        self.stutters = sums(np.diff(words.ids, prepend=-1) == 0, word_offsets)
        lowercase_vocab = Texts.of(words.vocabulary).ascii_lower().to_arrow()
        boilerplate = pa.array(
            [word + suffix for word in BOILERPLATE_WORDS for suffix in ("", ".")],
            pa.large_binary(),
        )
        is_boilerplate = pc.is_in(lowercase_vocab, boilerplate).to_numpy(
            zero_copy_only=False
        )
        self.furniture_words = sums(is_boilerplate[words.ids], word_offsets)
        is_copyright_sign = pc.starts_with(lowercase_vocab, "©").to_numpy(
            zero_copy_only=False
        )
        self.copyright_signs = sums(is_copyright_sign[words.ids], word_offsets)
        self.last_bytes = texts.data[words.ends[word_offsets[1:] - 1] - 1]

    def features(self) -> np.ndarray:
        def scale_and_clip(values: np.ndarray, low: float, high: float) -> np.ndarray:
            return np.clip((values - low) / (high - low), 0, 1)

        # Smooth the denominators so that very short lines do not produce extreme ratios.
        chars, words = self.chars + 8, self.words + 2
        ends_sentence = np.isin(self.last_bytes, list(b".!?"))
        line_counts = np.diff(self.offsets)
        is_fragment = ~ends_sentence & (self.words <= 6) & (self.chars <= 40)
        line_idx = concat_ranges(np.zeros_like(line_counts), line_counts)
        features = {
            "line": np.ones(len(words)),
            "sentence_end": ends_sentence,
            "short": self.words <= 3,
            "symbols": scale_and_clip(self.classes[_SYMBOL] / chars, 0.01, 0.08),
            "capitals": scale_and_clip(self.classes[_UPPER] / chars, 0.2, 0.6),
            "digits": scale_and_clip(self.classes[_DIGIT] / chars, 0.3, 0.8),
            "punctuation": scale_and_clip(
                self.classes[_PUNCTUATION] / chars, 0.12, 0.3
            ),
            "stutter": scale_and_clip(self.stutters / words, 0.15, 0.4),
            "repeated_words": self.repeat_words / words,
            "repeated_line": self.repeated,
            "fragment": is_fragment,
            "fragment_at_edge": is_fragment
            & ((line_idx < 2) | (line_idx >= np.repeat(line_counts, line_counts) - 2)),
            "furniture_words": scale_and_clip(
                self.furniture_words / words - 0.12 * ends_sentence, 0.12, 0.3
            ),
            "copyright_sign": (self.copyright_signs > 0) & (self.words <= 30),
        }
        return np.column_stack([features[name] for name in _PRIOR_WEIGHTS])


def _evaluate_batch(column: pa.Array, model: LineModel, rules: QualityRules) -> Columns:
    lines = _LineBatch(column)
    is_content = model.decode(lines.features(), lines.offsets)
    sum_per_text = partial(sums, offsets=lines.offsets)
    n_words = sum_per_text(lines.words)
    n_chars = sum_per_text(lines.chars)
    n_repeat_words = sum_per_text(lines.repeat_words)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    content_share = sum_per_text(lines.chars * is_content) / np.maximum(n_chars, 1)
    return {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": sum_per_text(lines.classes[_SYMBOL]),
        "n_dup_lines": sum_per_text(lines.repeated),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= rules.min_content_share),
        "content_share": content_share,
        "line_is_content": lists(is_content, lines.offsets),
    }


def _build_excerpts(lines: _LineBatch, keys: np.ndarray, labels: np.ndarray) -> Columns:
    """Split each text into excerpts of at most ``_EXCERPT_LINES`` lines, each with a pseudorandom sort key."""
    line_counts = np.diff(lines.offsets)
    line_idx = concat_ranges(np.zeros_like(line_counts), line_counts)
    starts = np.flatnonzero(line_idx % _EXCERPT_LINES == 0)
    offsets = np.append(starts, len(line_idx))
    return {
        "key": mix_hash64(
            (np.repeat(keys, line_counts) + line_idx)[starts].view(np.uint64)
        ).view(np.int64),
        "labels": lists(labels.astype(np.int64), offsets),
        "features": lists(lines.features().ravel(), offsets * len(_PRIOR_WEIGHTS)),
    }


def _build_document_excerpts(labelled: pa.RecordBatch) -> Columns:
    lines, (keys, quality) = _LineBatch(labelled["text"]), numbers(
        labelled, "key", "quality"
    )
    return _build_excerpts(lines, keys, np.repeat(quality, np.diff(lines.offsets)))


def page_lines(page: str) -> tuple[str, list[bool]]:
    """Return a page's text blocks as lines and whether each is in its ``<article>``; both are empty if it has none."""
    blocks = [token for token in tokenize_page(page) if token.words]
    in_article = [block.is_declared for block in blocks]
    return (
        ("\n".join(block.text for block in blocks), in_article)
        if any(in_article)
        else ("", [])
    )


def _build_page_excerpts(pages: pa.RecordBatch) -> Columns:
    texts, in_article = zip(*map(page_lines, to_strings(pages["html"])))
    lines = _LineBatch(pa.array(texts))
    # Articles can be low quality too, so only label a line as content if the default model agrees.
    predicted_content = DEFAULT_MODEL.decode(lines.features(), lines.offsets)
    return _build_excerpts(
        lines,
        *numbers(pages, "key"),
        np.concatenate(in_article).astype(bool) & predicted_content,
    )


def _sample_by_hash(
    rows: DataFrame, keys: DataFrame, id_column: str, count: int
) -> DataFrame:
    """Sample the ``count`` ids with the smallest hashes and return one row per id."""
    sampled_keys = (
        keys.withColumn("key", F.xxhash64(id_column)).orderBy("key").limit(count)
    )
    return dedupe_latest(rows.join(F.broadcast(sampled_keys), id_column), ["key"], [])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pages: DataFrame | None = None,
    max_documents: int = 4000,
    max_pages: int = 500,
) -> LineModel:
    """Fit the line model on all lines of at most ``max_documents`` labelled documents and ``max_pages`` pages.

    Both are sampled by id hash. Document lines inherit the document's ``quality`` label, 0 or 1. Page lines are content
    inside the ``<article>``, and boilerplate in the surrounding menus, adverts and footers. Excerpts of different texts
    are concatenated so that the training data includes label transitions. Null labels are skipped, and conflicting
    labels resolve to the minimum. Returns ``DEFAULT_MODEL`` if there are too few labelled lines.
    """
    schema = "key long, labels array<long>, features array<double>"
    valid_labels = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = _sample_by_hash(
        docs.select("doc_id", "text"), doc_labels, "doc_id", max_documents
    )
    excerpts = map_slices(sample, _build_document_excerpts, schema, "text")
    if pages is not None:
        sample = _sample_by_hash(
            pages.select("page_id", "html"),
            pages.select("page_id").distinct(),
            "page_id",
            max_pages,
        )
        excerpts = excerpts.union(
            map_slices(sample, _build_page_excerpts, schema, "html")
        )
    table = excerpts.toArrow().sort_by("key")

    line_labels, features = (
        pc.list_flatten(table[name]).to_numpy() for name in ("labels", "features")
    )
    if len(line_labels) < _SEQUENCE_LINES:
        return DEFAULT_MODEL
    # np.resize pads the last sequence by wrapping around to the first lines.
    shape = (-(-len(line_labels) // _SEQUENCE_LINES), _SEQUENCE_LINES)
    features = np.resize(features, (*shape, len(_PRIOR_WEIGHTS)))
    return fit_line_model(features, np.resize(line_labels, shape), DEFAULT_MODEL)


def _quality_result_column(model: LineModel, rules: QualityRules) -> Column:
    return map_column(
        partial(_evaluate_batch, model=model, rules=rules),
        _QUALITY_RESULT_SCHEMA,
        F.col("text"),
    )


def evaluate_quality(
    docs: DataFrame,
    model: LineModel = DEFAULT_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Append quality metrics and a pass/fail flag for each ``text``, replacing columns with the same names.

    * ``n_words``, ``word_chars``, ``n_symbols``: words (split on ASCII whitespace), their code points, ``SYMBOL_CHARS``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words in a 5-gram that is repeated within the text, including its first occurrence.
    * ``base_failed``: the text has too few words, or too many repeated words.
    * ``line_is_content``, ``content_share``: a label per non-blank line, and the share of characters in content lines.
    * ``kept``: the base rules passed, and the content share is at least ``min_content_share``.

    Null or empty texts get zero counts and fail. Rows are evaluated independently without a shuffle, so duplicate rows
    get the same result, other columns pass through, and empty input produces empty output.
    """
    return with_fields(docs, _quality_result_column(model, rules))


def drop_low_quality(
    docs: DataFrame,
    model: LineModel = DEFAULT_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with the input columns unchanged."""
    return docs.filter(_quality_result_column(model, rules)["kept"])
