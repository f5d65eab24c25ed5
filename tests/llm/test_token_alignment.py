"""Tests for cross-tokenizer alignment against a brute-force reference built on tokenizers and SentencePiece."""

import hashlib
import os
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from factorlake.llm import bpe, queries
from factorlake.llm.byte_tokenizers import (
    DEFAULT_BYTE_LEVEL,
    DEFAULT_PIECES,
    ByteLevelTokenizer,
    JointEncoder,
    PieceTokenizer,
)
from factorlake.llm.token_alignment import (
    TokenizerPair,
    align_corpus,
    unpack_groups,
    label_groups,
    link_tokens,
)
from tests.builders import rows, table
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    fail_first_task_attempt,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)

TOKENIZER_EDGE_CASES = [
    "<|endoftext|> <s></s><unk> <0x41>",
    "a▁b",
    "a  b   1 ",
    "x  y   \n z",
    "it 's 12 345",
    "日本語 です",
]


@cache
def libraries():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        f"{tokenizer_dir}/{DEFAULT_BYTE_LEVEL}"
    )
    hf_tokenizer.encode_special_tokens = True
    vocab_bytes = (
        bpe.load_tokenizer()
        .decode(pa.array([[token_id] for token_id in range(50256)]))
        .to_pylist()
    )
    return (
        hf_tokenizer,
        vocab_bytes,
        sentencepiece.SentencePieceProcessor(
            model_file=f"{tokenizer_dir}/{DEFAULT_PIECES}"
        ),
    )


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(ByteLevelTokenizer(), PieceTokenizer())


def tokenize_whole_text(text):
    """Return (token ID, bytes) pairs for tokenizers A and B, or empty lists unless both round-trip the text."""
    hf_tokenizer, vocab_bytes, sp_tokenizer = libraries()

    def piece_to_bytes(piece):
        is_byte = len(piece) == 6 and piece.startswith("<0x")
        return (
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        )

    a_tokens = [
        (token_id, vocab_bytes[token_id])
        for token_id in hf_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    ]
    b_tokens = [
        (token_id, piece_to_bytes(sp_tokenizer.id_to_piece(token_id)))
        for token_id in sp_tokenizer.encode(text or "")
    ]
    round_trips = text and all(
        b"".join(token_bytes for _, token_bytes in tokens) == f" {text}".encode()
        for tokens in (a_tokens, b_tokens)
    )
    return (a_tokens, b_tokens) if round_trips else ([], [])


def brute_force_alignment(records):
    """Return token-pair document frequencies and expected query rows by mapping each byte to its token."""
    alignments = []
    for doc_id, text in records:
        a_tokens, b_tokens = tokenize_whole_text(text)
        byte_to_token = (
            [
                index
                for index, (_, token_bytes) in enumerate(tokens)
                for _ in token_bytes
            ]
            for tokens in (a_tokens, b_tokens)
        )
        links = [(a_tokens[i][0], b_tokens[j][0]) for i, j in set(zip(*byte_to_token))]
        ends = [
            list(accumulate(len(token_bytes) for _, token_bytes in tokens))
            for tokens in (a_tokens, b_tokens)
        ]
        shared_boundaries = set(ends[0]) & set(ends[1])
        delimited_ids = (
            [
                f"{token_id}{';' if end in shared_boundaries else ','}"
                for (token_id, _), end in zip(*side)
            ]
            for side in zip((a_tokens, b_tokens), ends)
        )
        groups = ";".join(
            map(
                "|".join,
                zip(*("".join(side).split(";")[:-1] for side in delimited_ids)),
            )
        )
        digest = hashlib.sha256(groups.encode()).hexdigest() if a_tokens else ""
        alignments.append(
            (
                (
                    doc_id,
                    len(a_tokens),
                    len(b_tokens),
                    len(shared_boundaries),
                    len(links),
                ),
                links,
                digest,
            )
        )
    doc_counts = Counter(link for _, links, _ in alignments for link in set(links))
    max_counts = Counter()
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return doc_counts, [
        (
            *doc_stats,
            sum(doc_counts[link] == max_counts[link[0]] for link in links),
            sum(doc_counts[link] for link in links),
            digest,
        )
        for doc_stats, links, digest in alignments
    ]


@given(st.sets(st.integers(1, 80)), st.sets(st.integers(1, 80)))
def test_pointer_jumping_labels_groups_and_links_match_overlaps(
    a_boundaries, b_boundaries
):
    a_ends, b_ends = (
        np.array(sorted(boundaries | {81}))
        for boundaries in (a_boundaries, b_boundaries)
    )
    for ends, labels in zip((a_ends, b_ends), label_groups(a_ends, b_ends)):
        assert labels.tolist() == [
            sum(boundary < end for boundary in a_boundaries & b_boundaries)
            for end in ends
        ]
    overlaps = {
        (int((a_ends <= offset).sum()), int((b_ends <= offset).sum()))
        for offset in range(81)
    }
    assert list(zip(*link_tokens(a_ends, b_ends))) == sorted(overlaps)


def test_million_staggered_tokens_form_one_group():
    a_ends = np.arange(2, 10**6 + 1, 2)
    b_ends = np.append(np.arange(1, 10**6, 2), 10**6)
    assert not np.concatenate(label_groups(a_ends, b_ends)).any()


def test_per_word_encoding_matches_whole_text_encoding(monkeypatch):
    monkeypatch.setattr("factorlake.llm.byte_tokenizers._REMEMBERED_BYTES", 5000)
    tokenizer_pair = TokenizerPair(ByteLevelTokenizer(), PieceTokenizer())
    assert tokenizer_pair.a.by_words and tokenizer_pair.b.by_words
    encoder = JointEncoder(tokenizer_pair)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.text("   \n\t\x85  　▁\x00\x1c'sé1.я語😀") | st.text(),
            min_size=1,
            max_size=6,
        )
    )
    def assert_encodings_match(texts):
        ((_, encodings),) = encoder.encode(pa.array(texts, pa.string()))
        for side, tokens in enumerate(encodings):
            actual = [
                token_ids.tolist()
                for token_ids in np.split(tokens.ids, tokens.offsets[1:])
            ][:-1]
            assert actual == [
                [token_id for token_id, _ in tokenize_whole_text(text)[side]]
                for text in texts
            ]

    assert_encodings_match()


def test_query_matches_brute_force_on_sample_data(spark, sample):
    _, expected = brute_force_alignment(
        sample_rows(sample, "documents", "doc_id", "text")
    )
    assert rows(queries.token_alignments(spark, sample)) == sorted(expected)


def test_alignment_handles_edge_cases_long_texts_and_duplicate_rows(spark, tmp_path):
    records = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *TOKENIZER_EDGE_CASES,
                generate_text(1, 60_000),
                "x" * 30_000,
            ]
        ),
        (1, "again"),
        (1, "again"),
    ]
    table(DOCS_SCHEMA, [*records, (None, "again")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    _, expected = brute_force_alignment([(None, "again"), *records])
    assert rows(queries.token_alignments(spark, str(tmp_path))) == [
        expected[0],
        *sorted(expected[1:]),
    ]


@pytest.mark.parametrize("broadcast_pairs", [0, 30, 10**6])
def test_rare_pairs_are_joined_instead_of_broadcast(
    pair, broadcast_pairs, without_stack_traces
):
    texts = [
        f"the same words {generate_text(seed % 7, 12)} {generate_text(100 + seed, 5)}"
        for seed in range(30)
    ]
    doc_counts, expected = brute_force_alignment(enumerate(texts))
    alignment = align_corpus(
        fail_first_task_attempt(documents(texts)), pair, broadcast_pairs
    )
    assert rows(alignment.pairs, "a_id", "b_id", "n_docs") == sorted(
        (*link, n_docs) for link, n_docs in doc_counts.items()
    )
    assert rows(alignment.select("doc_id")) == [(row[0], *row[4:7]) for row in expected]


def test_preserves_extra_columns_and_handles_empty_input(pair):
    docs_df = with_conflicting_columns(
        documents(["Hello 42", None]), "key", "row_0", "pair", "packed", "n_links"
    )
    aligned_df = align_corpus(docs_df, pair).select(
        "key", "row_0", "pair", unpack_groups(F.col("packed")), "n_links"
    )
    a_ids, b_ids = (
        [token_id for token_id, _ in tokens]
        for tokens in tokenize_whole_text("Hello 42")
    )
    expected_groups = [(a_ids[:1], b_ids[:1]), (a_ids[1:], b_ids[1:])]
    assert rows(aligned_df) == [
        ("mine", "mine", "mine", [], 0, 0, 0),
        ("mine", "mine", "mine", expected_groups, 4, 4, 4),
    ]
    empty_alignment = align_corpus(documents([]), pair)
    assert rows(empty_alignment.select("doc_id")) == rows(empty_alignment.pairs) == []
