"""Tests for passage deduplication against a brute-force sliding-window implementation."""

import hashlib
import random
import re

import pytest

from factorlake.llm import queries
from factorlake.llm.repeated_passages import remove_repeated_passages
from tests.builders import rows, table
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)


def brute_force_repeated_passages(records, window):
    seen, results = set(), []
    for doc_id, text in sorted(records):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                kept_bytes,
            )
        )
    return results


def test_deduplication_handles_edge_cases_overlaps_and_threshold_boundary():
    passage = generate_text(1, 40).replace("é", "e")
    long_text = generate_text(2, 45_000)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        "<" + passage[:99] + ">",
        "<" + passage[5:105] + ">",
        passage[:60],
        passage[60:120],
    ]
    texts += [
        "a" * 100,
        "b" * 101,
        "#" + "xyz" * 35 + "#",
        "é" * 80,
        "ũ" + "é" * 80,
        generate_text(3, 30) * 3,
        passage,
    ]
    texts += [long_text, long_text[:150_000] + "!" + long_text[150_000:], "z" * 3000]
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(texts), "doc", "bytes", "spans", "origin")
    )
    assert rows(result_df) == brute_force_repeated_passages(enumerate(texts), 100)


@pytest.mark.parametrize(("window", "block_bytes"), [(16, 500), (41, 300), (100, 2000)])
def test_removes_overlapping_repeats_across_blocks(window, block_bytes):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", k=300)),
        "ab" * 100,
        "a" * 200,
        generate_text(window, 60),
    ]
    for _ in range(120):
        fragments = [
            (source := rng.choice(texts))[rng.randrange(len(source)) :][
                : rng.randint(1, 250)
            ]
            for _ in range(3)
        ]
        texts.append(rng.choice(["", "b", "c"]).join(fragments))
    records = list(
        zip(rng.sample(range(-(10**12), 10**12), 164), texts + [texts[3]] * 40)
    )
    result_df = remove_repeated_passages(
        table(DOCS_SCHEMA, records).repartition(3), window, block_bytes
    )
    assert rows(result_df) == brute_force_repeated_passages(records, window)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last():
    text = generate_text(4, 30)
    other_text = generate_text(5, 30)
    records = [
        (None, text),
        (7, text),
        (7, text),
        (8, "<" + other_text),
        (8, ">" + other_text),
    ]
    actual = rows(
        remove_repeated_passages(table(DOCS_SCHEMA, records)).selectExpr(
            "doc_id", "length(kept_bytes)"
        )
    )
    assert actual == [
        (None, 0),
        *[(7, len(text.encode()))] * 2,
        (8, 1),
        (8, 1 + len(other_text.encode())),
    ]


def test_empty_input_returns_no_rows():
    assert rows(remove_repeated_passages(documents([]))) == []


def test_query_matches_brute_force_on_sample_data(spark, sample):
    expected = brute_force_repeated_passages(
        sample_rows(sample, "documents", "doc_id", "text"), 100
    )
    assert rows(queries.repeated_passages(spark, sample)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in expected
    ]
