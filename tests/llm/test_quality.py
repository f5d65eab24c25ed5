"""Tests for the line CRF and quality metrics against brute force, and for filter accuracy on held-out labels."""

from collections import Counter
from itertools import compress, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorlake.llm import quality, queries
from factorlake.llm.line_crf import LineModel
from tests.builders import column, rows, table
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LineModel(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    features = rng.normal(size=(6, 3))
    paths = np.array(list(product((0, 1), repeat=6)))
    scores = paths @ features @ model.weights + model.transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(axis=1)
    probabilities = np.exp(scores) / np.exp(scores).sum()
    assert model.decode(
        np.tile(features, (2, 1)), np.array([0, 6, 6, 12])
    ).tolist() == 2 * list(paths[scores.argmax()])
    marginals, transition_counts = model.expectations(features[None])
    np.testing.assert_allclose(marginals[0], probabilities @ paths)
    assert transition_counts[0, 1] == pytest.approx(
        probabilities @ (np.diff(paths) == 1).sum(axis=1)
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*"a\n\r\x1c é#", "a ", "a ", "b\n"])).map("".join),
        min_size=1,
    )
)
def test_metrics_match_brute_force_on_generated_texts(texts):
    actual = quality._evaluate_batch(
        pa.array(texts, pa.string()), quality.DEFAULT_MODEL, quality.QualityRules()
    )
    assert list(zip(*(actual[name] for name in METRIC_COLUMNS))) == [
        brute_force_quality_metrics(text) for text in texts
    ]


def test_content_share_determines_whether_document_is_kept():
    menu = "\n".join(" | ".join(generate_text(seed, 8).split()) for seed in range(3))
    texts = [
        f"{menu}\n{generate_text(4, 60)}\nYes.\n{generate_text(5, 20)}",
        f"{menu}\n\n{generate_text(4, 12)}",
    ]
    assert rows(
        quality.evaluate_quality(documents(texts)),
        "doc_id",
        "base_failed",
        "kept",
        "line_is_content",
    ) == [
        (0, False, True, [False] * 3 + [True] * 3),
        (1, False, False, [False] * 3 + [True]),
    ]


def test_filter_handles_edge_cases_and_threshold_boundaries():
    at_limit, over_limit = (
        f"a b c d e {generate_text(1, n)} a b c d e" for n in (40, 39)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 9),
        over_limit,
        at_limit,
        generate_text(2, 10),
        generate_text(3, 300_000),
    ]
    docs_df = with_conflicting_columns(
        table(DOCS_SCHEMA, [*enumerate(texts), (11, texts[11]), (None, at_limit)]),
        "kept",
        "key",
        "quality",
    )
    labels_df = table(
        "doc_id long, quality int",
        [(0, 1), (4, None), (None, 0), (11, 0), (11, 1), (99, 1)],
    )
    assert quality.fit_quality_model(docs_df, labels_df) is quality.DEFAULT_MODEL
    for text, *metrics in rows(
        quality.evaluate_quality(docs_df), "text", *METRIC_COLUMNS
    ):
        assert tuple(metrics) == brute_force_quality_metrics(text)
    assert rows(quality.drop_low_quality(docs_df), "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, 10, 11, 11, 12)
    ]
    assert (
        rows(
            quality.drop_low_quality(
                docs_df.limit(0), quality.fit_quality_model(docs_df.limit(0), labels_df)
            )
        )
        == []
    )


def test_accuracy_on_held_out_labels(spark, sample):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, sample, name)
        for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    predictions_df = (
        quality.evaluate_quality(docs_df, model)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    assert np.mean(column(predictions_df.filter("quality = 1"), "kept")) > 0.99
    assert np.mean(column(predictions_df.filter("quality = 0"), "kept")) < 0.1


def test_line_classification_on_held_out_pages_and_common_boilerplate(spark, sample):
    docs_df, labels_df, pages_df = (
        queries.read_corpus_table(spark, sample, name)
        for name in ("documents", "labels", "pages")
    )
    model = quality.fit_quality_model(
        docs_df, labels_df, pages_df.filter("page_id % 2 = 0")
    )
    held_out = [
        quality.page_lines(html)
        for page_id, html in sample_rows(sample, "pages", "page_id", "html")
        if page_id % 2
    ]
    articles = pa.array(
        [
            "\n".join(compress(text.split("\n"), line_labels))
            for text, line_labels in held_out
        ]
    )
    texts, expected = zip(
        *compress(
            held_out,
            quality._evaluate_batch(articles, model, quality.QualityRules())["kept"],
        )
    )
    predicted = quality._evaluate_batch(pa.array(texts), model, quality.QualityRules())[
        "line_is_content"
    ].flatten()
    assert (
        np.mean(predicted.to_numpy(zero_copy_only=False) == np.concatenate(expected))
        > 0.9
    )

    boilerplate = "Accept all cookies\nSkip to main content\nPrivacy Policy\nOur team\nAll rights reserved.\nBack to top"
    prose = "She went back home after the contest.\nThe jury had accepted her terms, and the prize was hers."
    assert column(
        quality.evaluate_quality(documents([boilerplate, prose]), model),
        "content_share",
        "doc_id",
    ) == [0, 1]


def test_training_uses_all_lines_of_labelled_documents(monkeypatch):
    monkeypatch.setattr(
        quality, "fit_line_model", lambda features, labels, prior: labels
    )
    docs_df = documents(
        "\n".join(generate_text(seed + n, 9) for n in range(n_lines))
        for seed, n_lines in [(0, 100), (200, 28)]
    )
    training_labels = quality.fit_quality_model(
        docs_df, table("doc_id long, quality long", [(0, 1), (1, 0)])
    )
    assert (training_labels.size, training_labels.sum()) == (128, 100)


def test_query_matches_brute_force_and_labels_on_sample_data(spark, sample):
    expected = [
        (doc_id, *brute_force_quality_metrics(text))
        for doc_id, text in sample_rows(sample, "documents", "doc_id", "text")
    ]
    actual = rows(
        queries.quality_verdicts(spark, sample), "doc_id", *METRIC_COLUMNS, "kept"
    )
    assert [row[:-1] for row in actual] == sorted(expected)
    labels = dict(sample_rows(sample, "labels", "doc_id", "quality"))
    is_correct = [
        kept == (labels[doc_id] and not base_failed)
        for doc_id, *_, base_failed, kept in actual
        if doc_id in labels
    ]
    assert np.mean(is_correct) > 0.99
