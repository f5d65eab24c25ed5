"""Tests for the class-based language model, using reference counts and a grammar with known word classes."""

import math
import random
from collections import Counter
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from factorlake.llm import queries, queries_sql, word_classes, word_exchange
from factorlake.llm.class_model import (
    ClassModelConfig,
    fit_class_model,
    score_corpus,
    tokenize_corpus,
    witten_bell,
)
from tests.builders import column, rows, table
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)

WORD_CLASSES = [[f"{pos}{n}" for n in range(12)] for pos in ("article", "noun", "verb")]
SMALL_MODEL_SHAPE = ClassModelConfig(order=3, classes=4, sweeps=4, ending_units=8)


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(class_words) for _ in range(count) for class_words in WORD_CLASSES
    )


RECORDS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(generate_sentences(n, 20) for n in range(60)),
            generate_sentences(0, 100_000).upper(),
        ]
    )
]
RECORDS += [RECORDS[11], (None, generate_sentences(70, 3))]


@pytest.fixture(scope="module")
def corpus():
    return tokenize_corpus(
        with_conflicting_columns(table(DOCS_SCHEMA, RECORDS), "held_out", "block"),
        F.col("doc_id") % 5 == 1,
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_class_model(corpus, SMALL_MODEL_SHAPE)


def test_insertion_gains_match_log_likelihood_change():
    rng = np.random.default_rng(0)
    bigrams, (successors, predecessors), self_loops = (
        rng.integers(0, 9, (5, 5)).astype(float),
        rng.integers(0, 4, (2, 5)),
        3,
    )

    def log_likelihood_after_insert(target):
        one_hot = np.eye(5)[target]
        return word_classes.log_likelihood(
            bigrams
            + np.outer(one_hot, successors + self_loops * one_hot)
            + np.outer(predecessors, one_hot)
        )

    gains = word_classes.insertion_gains(bigrams, successors, predecessors, self_loops)
    np.testing.assert_allclose(
        np.diff(gains),
        np.diff([log_likelihood_after_insert(target) for target in range(5)]),
    )


def test_exchange_moves_match_brute_force_search():
    rng = np.random.default_rng(2)
    words = pa.array([f"w{n}" for n in range(40)], pa.binary())
    classes = np.append(0, rng.integers(1, 5, 39))
    tokens = np.append(rng.zipf(1.3, 600) % 40, 0)

    def count_class_bigrams(assignment):
        return (
            np.bincount(
                5 * np.roll(assignment[tokens], 1) + assignment[tokens], minlength=25
            ).reshape(5, 5)
            * 1.0
        )

    def score_move(word, target):
        return word_classes.log_likelihood(
            count_class_bigrams(np.where(np.arange(40) == word, target, classes))
        )

    best_classes = {
        word: max(range(1, 5), key=lambda target: score_move(word, target))
        for word in set(tokens) - {0}
    }
    keys = word_exchange.word_keys(words, classes, 5).view(np.int64)
    expected = {
        keys[w]: dest
        for w, dest in best_classes.items()
        if score_move(w, dest) > score_move(w, classes[w]) + 0.1
    }
    context_counts = pa.record_batch(
        word_exchange.count_sharded_contexts(words, classes, tokens, 5, 3)
    )
    moves = word_exchange.exchange_words(
        [context_counts.select(["shard", "cells", "counts"])],
        count_class_bigrams(classes),
        0.1,
    )
    assert (
        {
            key: dest
            for batch in moves
            for key, dest in zip(batch["key"], batch["target"])
        }
        == expected
        != {}
    )


def test_word_sweeps_reassign_rare_words_to_correct_classes():
    rare_words = [f"once{n}xyz" for n in range(30)]
    texts = [generate_sentences(n, 9).split() for n in range(30)]
    texts = [
        " ".join([*words[: 3 + n % 3], rare_words[n], *words[4 + n % 3 :]])
        for n, words in enumerate(texts)
    ]
    tokenized = tokenize_corpus(documents([*texts, generate_sentences(50, 3000)]))
    unit_model, word_model = (
        fit_class_model(tokenized, replace(SMALL_MODEL_SHAPE, word_sweeps=sweeps))
        for sweeps in (0, 2)
    )
    class_by_word = {
        word.decode(): class_id for word, _, class_id in rows(word_model.word_classes())
    }
    assert [class_by_word[word] for word in rare_words] == [
        class_by_word[WORD_CLASSES[n % 3][0]] for n in range(30)
    ]
    unit_score, word_score = (
        sum(column(score_corpus(tokenized, model), "score"))
        for model in (unit_model, word_model)
    )
    assert word_score > unit_score + 30


def test_smoothed_transitions_are_probability_distributions():
    counts = np.random.default_rng(1).poisson(0.3, (4, 4, 4))
    assert witten_bell(counts).min() > 0
    np.testing.assert_allclose(witten_bell(counts).sum(axis=-1), 1)


def test_exchange_clustering_recovers_parts_of_speech(model):
    assigned_classes = [
        set(model.probabilities.classes(pa.array(class_words, pa.binary())))
        for class_words in WORD_CLASSES
    ]
    assert sorted(map(sorted, assigned_classes)) == [[1], [2], [3]]


def test_scores_match_reference_implementation(corpus, model):
    docs = [
        (doc_id, (doc_id or 0) % 5 == 1, [*split_words(text, lower=True), ""])
        for doc_id, text in RECORDS
    ]
    vocabulary = sorted({word for *_, tokens in docs for word in tokens})
    class_by_word = dict(
        zip(
            vocabulary,
            model.probabilities.classes(pa.array(vocabulary, pa.binary())).tolist(),
        )
    )
    class_by_word |= {
        word.decode(): class_id for word, _, class_id in rows(model.word_classes())
    }

    def get_class_trigrams(tokens):
        classes = [0, 0, *map(class_by_word.get, tokens)]
        return zip(classes, classes[1:], classes[2:])

    word_counts = Counter()
    ngram_counts = Counter()
    class_totals = [0.5] * 4
    for _, held_out, tokens in docs:
        for trigram, word in (
            [] if held_out else zip(get_class_trigrams(tokens), tokens)
        ):
            class_totals[class_by_word[word]] += 1 + (
                word != "" and word not in word_counts
            )
            word_counts[word] += 1
            ngram_counts.update(trigram[start:] for start in range(3))
    n_train_tokens = word_counts.total()

    @cache
    def smoothed_prob(ngram):
        backoff_prob = smoothed_prob(ngram[1:]) if len(ngram) > 1 else 1 / 4
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        return (
            (ngram_counts[ngram] + len(successor_counts) * backoff_prob)
            / (sum(successor_counts) + len(successor_counts))
            if successor_counts
            else backoff_prob
        )

    def build_expected_row(doc_id, held_out, tokens):
        base_score = math.fsum(
            math.log10(
                (word_counts[word] + 1) / (n_train_tokens + len(word_counts) + 1)
            )
            for word in tokens
        )
        score = math.fsum(
            math.log10(
                smoothed_prob(trigram)
                * (word_counts[word] + 0.5)
                / class_totals[class_by_word[word]]
            )
            for trigram, word in zip(get_class_trigrams(tokens), tokens)
        )
        n_in_vocab = sum(word in word_counts for word in tokens)
        return pytest.approx(
            (
                doc_id,
                held_out,
                len(tokens),
                n_in_vocab,
                n_train_tokens,
                base_score,
                score,
                10 ** (-score / len(tokens)),
            )
        )

    sorted_docs = sorted(docs, key=lambda doc: -1 if doc[0] is None else doc[0])
    assert rows(score_corpus(corpus, model)) == [
        build_expected_row(*text) for text in sorted_docs
    ]


def test_perplexity_reflects_grammaticality_on_unseen_corpus(model):
    text = generate_sentences(99, 30)
    unseen_corpus = tokenize_corpus(
        documents([text, " ".join(reversed(text.split())), "never seen"]).repartition(
            3, "doc_id"
        )
    )
    (_, grammatical_ppl), (_, reversed_ppl), (_, oov_ppl) = rows(
        score_corpus(unseen_corpus, model), "doc_id", "perplexity"
    )
    assert grammatical_ppl < 15 < 1000 < min(reversed_ppl, oov_ppl)


@pytest.mark.parametrize("texts", [[], ["only held out"]])
def test_handles_empty_training_set(texts):
    held_out_corpus = tokenize_corpus(documents(texts), held_out=True)
    actual = rows(
        score_corpus(
            held_out_corpus,
            fit_class_model(held_out_corpus, ClassModelConfig(sweeps=1)),
        )
    )
    assert [row[:6] for row in actual] == [(0, True, 4, 0, 0, 0)] * len(texts)
    assert all(-100 < row[6] < 0 for row in actual)


def test_sample_baseline_matches_reference_sql_and_model_outperforms_it(spark, sample):
    scores = queries.language_model_scores(spark, sample).toArrow()
    expected = run_sql(sample, queries_sql.UNIGRAM_SCORES, ["documents"])
    assert_same_rows(scores.select(expected.column_names), expected)
    held_out = scores.to_pandas().query("held_out")
    assert held_out.score.sum() > held_out.base_score.sum()
