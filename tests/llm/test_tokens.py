"""Tests for byte-pair encoding against tiktoken, and for token count statistics against NumPy."""

import hashlib
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from factorlake.llm import bpe, queries, token_counts
from tests.builders import rows, table
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)


def build_tiktoken_encoder(tokenizer):
    ranks = tokenizer._ranks
    return tiktoken.Encoding(
        "test", pat_str=bpe.DEFAULT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer()


@pytest.fixture(scope="module")
def expected(tokenizer):
    encoder = build_tiktoken_encoder(tokenizer)
    return lambda text: encoder.encode_ordinary(text or "")


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text("aabe'st 01.\n\t\r\x1c\x85 éßя中²😀", max_size=60), max_size=5))
def test_encoding_matches_tiktoken_for_arbitrary_text(tokenizer, expected, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_for_all_code_points(tokenizer, expected):
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(chars), 1 << 16):
        # The apostrophe groups with the "s" after a letter, digit or space; otherwise it joins the preceding character.
        text = "'s".join(chars[start : start + (1 << 16)])
        assert np.array_equal(
            tokenizer.encode(pa.array([text])).flatten(), expected(text)
        ), hex(start)


@pytest.mark.parametrize("size", [1023, 1024, 1025, 20_001])
def test_matrix_and_heap_merges_match_tiktoken_for_long_pieces(
    tokenizer, expected, size
):
    texts = [
        "a" * size,
        " " * size,
        "=-" * size,
        "".join(random.Random(size).choices("ethan", k=size)),
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        expected(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(4))
def test_merges_leftmost_first_with_shuffled_ranks(seed):
    rng = random.Random(seed)
    merges = rng.sample(
        [
            bytes(token)
            for size in (2, 3, 4, 5)
            for token in product(b"ab", repeat=size)
        ],
        30,
    )
    custom_bpe = bpe.Tokenizer(
        {
            token: rank
            for rank, token in enumerate([bytes([b]) for b in range(256)] + merges)
        }
    )
    texts = ["".join(rng.choices("ab", k=size)) for size in [*range(1, 60), 1500]]
    assert custom_bpe.encode(pa.array(texts)).to_pylist() == build_tiktoken_encoder(
        custom_bpe
    ).encode_ordinary_batch(texts)


def test_edge_case_rows_round_trip(tokenizer, expected):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, "<|endoftext|>", generate_text(1, 400_000)]),
        (None, "no id"),
        (4, "a"),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(
            table(DOCS_SCHEMA, records), "token_ids", "decoded", "ids"
        ),
        tokenizer,
    )
    actual = bpe.decode(encoded_df, tokenizer).toArrow().to_pylist()
    assert [(row["doc_id"], row["text"]) for row in actual] == records
    for row in actual:
        assert row["token_ids"] == expected(row["text"])
        assert (row["decoded"].decode(), row["ids"]) == (row["text"] or "", "mine")


def test_decode_treats_null_as_empty_and_rejects_unknown_ids(tokenizer):
    assert tokenizer.decode(
        pa.array([None, [64]], pa.list_(pa.int32()))
    ).to_pylist() == [b"", b"a"]
    for ids in ([10**6], [-1], [None, 1]):
        with pytest.raises((IndexError, ValueError)):
            tokenizer.decode(pa.array([ids]))


def test_sample_documents_round_trip(spark, sample, expected):
    def compute_fingerprint(text):
        ids = np.array(expected(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids.tobytes()).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected_rows = [
        (doc_id, *compute_fingerprint(text))
        for doc_id, text in sample_rows(sample, "documents", "doc_id", "text")
    ]
    assert rows(queries.token_round_trip(spark, sample)) == sorted(expected_rows)


def test_length_histogram_gives_exact_quantiles_and_truncated_totals(
    tokenizer, expected
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        "a",
        *(generate_text(n, n * n) for n in range(1, 70, 4)),
    ]
    lengths = np.array([len(expected(text)) for text in texts])
    histogram = token_counts.length_histogram(
        with_conflicting_columns(documents(texts), "n_tokens", "band"), tokenizer
    )
    assert lengths.max() > 2 * token_counts._LENGTH_BUCKET_SIZE
    assert rows(histogram) == [
        (
            n,
            sum(lengths == n),
            sum(lengths >= n),
            lengths[lengths >= n].sum(),
            np.minimum(lengths, n).sum(),
        )
        + (np.mean(lengths <= n), len(lengths), lengths.sum())
        for n in np.unique(lengths)
    ]
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    limits = [0, 1, 2, 1000, 10**6]
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert rows(token_counts.length_quantiles(histogram, probabilities)) == list(
        zip(probabilities, quantiles)
    )
    assert rows(token_counts.truncated_totals(histogram, limits)) == [
        (
            n,
            sum(lengths > n),
            np.minimum(lengths, n).sum(),
            np.maximum(lengths - n, 0).sum(),
        )
        for n in limits
    ]


def test_empty_table_has_no_tokens(tokenizer):
    assert rows(bpe.decode(bpe.encode(documents([]), tokenizer), tokenizer)) == []
    assert rows(token_counts.length_histogram(documents([]), tokenizer)) == []
