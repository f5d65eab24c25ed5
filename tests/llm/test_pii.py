"""Personal data. Every address, number, name and secret here is made up for the test."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorlake.llm import pii, pii_model, queries
from factorlake.llm.pii_examples import generate_synthetic_examples
from factorlake.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from factorlake.llm.pii_segments import Tokens
from tests.builders import column, rows, table
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)


def find_reference_pii_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(value):
        return (
            sum(extract_digits(value)[::-2])
            + sum(2 * d - 9 * (d > 4) for d in extract_digits(value)[-2::-2])
        ) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    named_rules = zip(PATTERN_KINDS, rules)
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in named_rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


TEXT_FRAGMENTS = [
    *"a_@.+- (0é",
    "1.",
    "255.",
    "256",
    "0001.",
    "4242",
    "4242 4242 ",
    "a@b.c",
    "+1 555",
]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_pii_spans(text)


def enumerate_labellings(start, end):
    """Yield every segmentation into single non-entity tokens and entities of up to three tokens, labelled 1 or 2."""
    if start == end:
        yield []
    for length, label in [
        (1, 0),
        *((length, label) for length in (1, 2, 3) for label in (1, 2)),
    ]:
        if start + length <= end:
            yield from (
                [(start, length - 1, label), *rest]
                for rest in enumerate_labellings(start + length, end)
            )


@pytest.mark.parametrize("seed", range(12))
def test_best_segmentation_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-0.5, 1, (5, 3, 3))
    transitions = rng.normal(size=(3, 3))
    scores[:, :, 0], transitions[0, 0] = [0, -1e9, -1e9], 0
    paths = list(enumerate_labellings(0, 5))
    labels = [[0, *(label for *_, label in path), 0] for path in paths]
    path_scores = np.array(
        [
            scores[*zip(*path)].sum()
            + transitions[path_labels[:-1], path_labels[1:]].sum()
            for path, path_labels in zip(paths, labels)
        ]
    )

    segments = sorted({segment for path in paths for segment in path if segment[2]})
    first_token, last_offset, label = np.array(segments).T
    best_indices = pii_model.find_best_segmentation(
        first_token,
        last_offset + 1,
        label,
        scores[first_token, last_offset, label],
        transitions,
    )
    assert [segments[index] for index in best_indices] == [
        segment for segment in paths[path_scores.argmax()] if segment[2]
    ]

    expected_marginals = np.zeros_like(scores)
    expected_counts = np.zeros_like(transitions)
    for path, path_labels, probability in zip(
        paths, labels, np.exp(path_scores) / np.exp(path_scores).sum()
    ):
        expected_marginals[tuple(zip(*path))] += probability
        np.add.at(expected_counts, (path_labels[:-1], path_labels[1:]), probability)
    actual_marginals, actual_counts = pii_model.expectations(scores[None], transitions)
    np.testing.assert_allclose(actual_marginals[0], expected_marginals, atol=1e-9)
    np.testing.assert_allclose(actual_counts, expected_counts, atol=1e-9)


def test_precision_and_recall_on_held_out_examples():
    examples = generate_synthetic_examples(1000, seed=1)
    predicted = pii.default_model().find([text for text, _ in examples])
    true_positives = sum(
        len(set(spans) & set(expected))
        for spans, (_, expected) in zip(predicted, examples)
    )
    assert true_positives > 0.95 * sum(map(len, predicted))
    assert true_positives > 0.95 * sum(len(expected) for _, expected in examples)


# Handwritten examples, phrased differently from the training sentences. Braces mark the PII spans.
ANNOTATED_SENTENCES = """
Patient {John Smith}, born {12 March 1984}, was admitted on Tuesday.
Regards, {Anna Schmidt}
Tel: {0044 20 7946 0958}
password: {hunter2}
The parcel goes to {Laura Whitfield} at {48 Maple Avenue}, next to the bakery.
We met {Carlos Mendoza} and {Priya Raman} outside the station.
Her flat is at {221B Baker Street} in London.
Bitte an Frau {Okonkwo}, {Lindenstraße 14}, Berlin schicken.
My date of birth is {07/23/1991} and my number is {(415) 555-0132}.
Yesterday {Peter Novak} resigned from the board.
You can reach the night desk on {+44 20 7946 0123} after six.
According to Dr. {Nakamura}, the sample was clean.
He logged in from {203.0.113.77} with the password {Tulip2020} twice.
Invoices should be mailed to {billing@example.org} before Friday.
The refund went to card {5555-5555-5555-4444} yesterday.
Applicant: {Fatima Haddad}, DOB {1979-11-02}, SSN {219-09-9999}.
They moved to {1600 Willow Creek Road} last spring.
Please ask {Mary Jane Holloway} for the key.
Wire the deposit to {DE89 3704 0044 0532 0130 00} by noon.
She was born on {June 5, 1962} in a small town.
Thanks again, {Kevin Brandt}
The witness, {Tomasz Wieczorek}, declined to comment.
Our driver {Samuel Ortiz} will ring {555-867-5309} on arrival.
export API_TOKEN={9f86d081884c7d659a2feaa0c55ad015}
ISBN 0-306-40615-2 is out of print.
The event has timestamp 1700000000123456 in the log.
md5: d41d8cd98f00b204e9800998ecf8427e
Dear Customer, your parcel is on its way.
The treaty was signed on 14 July 1998 in New York.
Golden Gate Park and the Royal Albert Hall draw 2,500,000 visitors.
Choose a password that is hard to guess.
Python 3.12 added 14 new modules, says the Release Team.
Wall Street closed 120 points lower on Monday.
"""


def test_precision_and_recall_on_handwritten_sentences():
    texts, expected = [], set()
    for row, annotated in enumerate(ANNOTATED_SENTENCES.strip().splitlines()):
        texts.append(re.sub("[{}]", "", annotated))
        expected |= {
            (row, m.start() - 2 * n, m.end() - 2 * n - 2)
            for n, m in enumerate(re.finditer("{.*?}", annotated))
        }
    predicted = {
        (row, *span[1:])
        for row, spans in enumerate(pii.default_model().find(texts))
        for span in spans
    }
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))
    assert {span for span in expected if span[0] < 4} <= predicted
    assert not [
        row for row, *_ in predicted if re.match("ISBN|The event|md5|Dear", texts[row])
    ]


def test_score_bound_pruning_matches_exhaustive_scoring(monkeypatch):
    monkeypatch.setattr(pii_model, "_CHUNK", 97)
    texts = [
        ANNOTATED_SENTENCES,
        generate_text(3, 300),
        " ".join(text for text, _ in generate_synthetic_examples(300, seed=2)),
        *EDGE_CASE_TEXTS[1:],
    ]
    model, tokens = pii.default_model(), Tokens(texts)
    first_token, length, segment_hashes = pii_model._enumerate_segments(
        tokens, np.arange(len(tokens))
    )
    hashes = np.column_stack(
        (
            tokens.openings(first_token),
            tokens.closings(first_token + length - 1),
            segment_hashes,
        )
    )
    scores = model.weights[model._places(hashes)].sum(axis=1)
    segment, kind = np.indices(scores.shape).reshape(2, -1)
    best_indices = pii_model.find_best_segmentation(
        first_token[segment],
        length[segment],
        kind + 1,
        scores.ravel(),
        model.transitions,
    )
    first_token, last_token = (
        first_token[segment[best_indices]],
        (first_token + length - 1)[segment[best_indices]],
    )
    expected = zip(
        tokens.row[first_token],
        np.take(model.kinds, kind[best_indices]),
        tokens.start[first_token],
        tokens.end[last_token],
    )
    assert [
        (row, *span) for row, spans in enumerate(model.find(texts)) for span in spans
    ] == list(expected)
    assert (tokens.end - tokens.start).sum() >= len("".join("".join(texts).split()))


REDACTION_CASES = {
    "😀 Mail jo.doe@example.com, or +1 (202) 555-0143 now.": "😀 Mail [EMAIL], or [PHONE] now.",
    "Call (202) 555-0143 or jo [at] example [dot] com today": "Call [PHONE] or [EMAIL] today",
    "Dear Maria Lopez, SSN 078-05-1120 came from 192.0.2.17.": "Dear [NAME], SSN [NATIONAL_ID] came from [IP].",
    "paid with 4242 4242 4242 4242 and 1234567812345678 too": "paid with [CARD] and [CARD] too",
    f'token = "{"0a1b2c3d4e" * 4}" leaked': 'token = "[SECRET]" leaked',
    f"use AKIA{'X' * 16} with password={'0a1b2c' * 3} there": "use [SECRET] with password=[SECRET] there",
    "IBAN GB00 TEST 1234 5698 7654 32 or NL00TEST0417164300 then": "IBAN [BANK_ACCOUNT] or [BANK_ACCOUNT] then",
    "ring 020 7946 0958 or Tel. 030/2312500 today": "ring [PHONE] or Tel. [PHONE] today",
    "see 10.0.0.1@example.com here": "see [EMAIL] here",
}
NON_PII_TEXTS = [
    "Released 2021-03-04 as v1.2.3 for $12.50; see pages 10-20 and Figure 4.",
    "It had 1,234,567 people in 1999, under CC BY-NC 4.0. Your order 1234567812345678 has shipped.",
    "Neither 999.1.1.1 nor 12.300.4.5 is an address.",
    generate_text(1, 50),
]


def test_redacts_pii_and_preserves_other_text():
    texts = [*REDACTION_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    redacted = column(pii.redact_personal_data(documents(texts)), "text", "doc_id")
    assert redacted == [REDACTION_CASES.get(text, text) for text in texts]


def test_detection_handles_edge_cases():
    long_text = (
        "x" * 300_000
        + " "
        + "1" * 100_000
        + " "
        + "7, " * 5000
        + generate_text(2, 200_000)
        + " "
    )
    docs_df = with_conflicting_columns(
        table(
            DOCS_SCHEMA,
            [(None, "é a@b.c"), (1, long_text + "a@b.c"), (2, None), (2, None)],
        ),
        "spans",
    )
    assert rows(pii.find_personal_data(docs_df), "doc_id", "spans") == [
        (None, [("email", 2, 7, True)]),
        (1, [("email", len(long_text), len(long_text) + 5, True)]),
        *[(2, [])] * 2,
    ]
    assert rows(pii.find_personal_data(documents([]))) == []


def test_query_matches_reference_on_sample_data(spark, sample):
    actual = rows(queries.personal_data(spark, sample))
    for row, (doc_id, text) in zip(
        actual, sorted(sample_rows(sample, "documents", "doc_id", "text")), strict=True
    ):
        spans = sorted(find_reference_pii_spans(text), key=lambda span: span[1])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        assert row[:6] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        assert set(formatted_spans) <= set(row[6].split(","))
        assert bool(row[6]) == bool(
            spans or re.search("[0-9]{16}|[0-9A-Fa-f]{40}", text)
        )
