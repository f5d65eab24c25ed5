"""Byte-level byte-pair encoding (BPE) and decoding with a published table of merge ranks.

Each text is pre-tokenized into pieces with a regex. The distinct pieces in a slice are bucketed by length, and each
bucket becomes a padded matrix of token ids. Each iteration merges the leftmost lowest-rank pair in every row and
shifts the remaining tokens left; rows with no mergeable pair are removed from the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Mapping
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.llm.arrays import sizes_to_offsets, concat_ranges, mix_hash64
from factorlake.llm.kernels import SLICE_BYTES, lists, map_column
from factorlake.llm.texts import Texts, to_strings

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern for the default ranks.
DEFAULT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or digits after Unicode 16.0, the version tiktoken uses for split patterns.
_ADDED_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEW_UNICODE_CHAR_CLASS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _ADDED_AFTER_UNICODE_16
)
# The leading single range is a cheap prefilter that skips most text quickly.
_NEW_UNICODE_RE = re.compile(
    f"[{_NEW_UNICODE_CHAR_CLASS[0]}-{_NEW_UNICODE_CHAR_CLASS[-1]}](?<=[{_NEW_UNICODE_CHAR_CLASS}])"
)
_NONCHARACTER = "\U0010fffe"

# Sentinel for row padding and for the rank of an unmergeable pair.
_NO_RANK = np.iinfo(np.int32).max
# Matrix merging is quadratic in row length, so longer pieces use an equivalent heap-based algorithm.
_MAX_ROW_WIDTH = 1024


class _PairTable:
    """An open-addressing hash table mapping a pair of token ids to the merged token's id, which is also its rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._mask = (1 << (3 * len(merged) + 1).bit_length()) - 1
        self._keys = np.full(self._mask + 1, -1, np.int64)
        self._merged = np.full(self._mask + 1, _NO_RANK, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            free = self._keys[slots] < 0
            self._keys[slots[free]] = keys[free]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) & self._mask

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        return keys, mix_hash64(keys.view(np.uint64)).view(np.int64) & self._mask

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._locate(left, right)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) & self._mask
        return self._merged[slots].reshape(left.shape)


class Tokenizer:
    """A BPE tokenizer defined by merge ranks and a split pattern. Special tokens are treated as ordinary text."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = DEFAULT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _PairTable(ranks)
        if self._pattern.groups:
            raise ValueError("The split pattern must not have capturing groups.")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        matches = [self._split(text) for text in to_strings(texts)]
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.large_string()
        ).dictionary_encode()
        unique_pieces = Texts.of(pieces.dictionary)
        indices = pieces.indices.to_numpy()
        ids, counts = self._encode_pieces(unique_pieces)
        text_offsets = sizes_to_offsets(counts[indices])[
            sizes_to_offsets([len(row) for row in matches])
        ]
        return lists(
            ids[concat_ranges(unique_pieces.offsets[indices], counts[indices])],
            text_offsets,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("A token id is null or not in the vocabulary.")
        token_bytes = Texts.of(tokens)
        row_offsets = sizes_to_offsets(
            pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        )
        return Texts(token_bytes.data, token_bytes.offsets[row_offsets]).to_arrow()

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize ``text``, treating characters added after Unicode 16.0 as unassigned."""
        masked, num_replaced = _NEW_UNICODE_RE.subn(_NONCHARACTER, text)
        if not num_replaced:
            return self._pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_pieces(self, pieces: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, stored at each piece's byte offset, and the token count per piece."""
        ids = self._byte_ids[pieces.data]
        counts = pieces.sizes
        starts = pieces.offsets[:-1]
        vocab_ids = pc.fill_null(
            pc.index_in(pieces.to_arrow(), self._tokens), -1
        ).to_numpy()
        ids[starts[vocab_ids >= 0]], counts[vocab_ids >= 0] = (
            vocab_ids[vocab_ids >= 0],
            1,
        )

        buckets = np.where(
            counts > _MAX_ROW_WIDTH, 0, np.ceil(2 * np.log2(np.maximum(counts, 1)))
        )
        for row in np.flatnonzero(counts > _MAX_ROW_WIDTH):
            merged = self._merge_long(
                pieces.data[starts[row] : starts[row] + counts[row]].tobytes()
            )
            ids[starts[row] : starts[row] + len(merged)], counts[row] = merged, len(
                merged
            )
        for bucket in np.unique(buckets[buckets > 0]):
            rows = np.flatnonzero(buckets == bucket)
            token_mask = np.arange(counts[rows].max()) < counts[rows, None]
            matrix = np.full(token_mask.shape, _NO_RANK, np.int32)
            matrix[token_mask] = ids[concat_ranges(starts[rows], counts[rows])]
            matrix = self._merge_rows(matrix)
            counts[rows] = (matrix != _NO_RANK).sum(axis=1)
            ids[concat_ranges(starts[rows], counts[rows])] = matrix[matrix != _NO_RANK]
        return ids, counts

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row until none remain. Padding both ends gives every token two neighbours."""
        matrix = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_RANK)
        result = np.full_like(matrix, _NO_RANK)
        pending = np.arange(len(matrix))
        ranks = self._pairs.ranks(matrix[:, :-1], matrix[:, 1:])
        while len(pending):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(pos)), pos]
            active = merged != _NO_RANK
            result[pending[~active], : matrix.shape[1]] = matrix[~active]
            pending = pending[active]
            matrix = matrix[active]
            ranks = ranks[active]
            pos = pos[active]
            merged = merged[active]

            rows = np.arange(len(pos))
            prefix_mask = np.arange(ranks.shape[1]) < pos[:, None]
            matrix = np.where(prefix_mask, matrix[:, :-1], matrix[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            matrix[rows, pos] = merged
            ranks[rows, pos - 1] = self._pairs.ranks(matrix[rows, pos - 1], merged)
            ranks[rows, pos] = self._pairs.ranks(merged, matrix[rows, pos + 1])
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Encode a long piece with a heap and a linked list of token spans, in the merge order of ``_merge_rows``."""
        size = len(piece)
        end_of = list(range(1, size + 2))
        start_of = list(range(-1, size))
        heap = []

        def push_pair(start: int) -> None:
            middle = end_of[start]
            if (
                start >= 0
                and middle < size
                and (rank := self._ranks.get(piece[start : end_of[middle]])) is not None
            ):
                heapq.heappush(heap, (rank, start, middle, end_of[middle]))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_of[start] == middle and end_of[middle] == end:
                end_of[start], end_of[middle], start_of[end] = end, 0, start
                push_pair(start_of[start])
                push_pair(start)
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(end_of[:size])
            if end
        ]


@cache
def _read_tokenizer(path: str, pattern: str) -> Tokenizer:
    with open(path, "rb") as file:
        entries = [line.split() for line in file if line.strip()]
    return Tokenizer(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def load_tokenizer(
    path: str | None = None, pattern: str = DEFAULT_PATTERN
) -> Tokenizer:
    """Load a tokenizer from a file of base64 tokens and ranks, by default ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``.

    The file is only needed on the driver.
    """
    return _read_tokenizer(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), pattern
    )


def encode(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Add or replace ``token_ids`` with the untruncated encoding of each text. Does not shuffle.

    Null and empty texts yield an empty list. Duplicate rows are encoded identically, other columns pass through, and
    empty input returns no rows.
    """
    ids = map_column(
        lambda texts: {"ids": tokenizer.encode(texts)},
        "ids array<int>",
        F.col(text_col),
        2 * SLICE_BYTES,
    )
    return docs.withColumn("token_ids", ids["ids"])


def decode(
    encoded: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the bytes decoded from the token ids.

    The output is binary because a truncated list may end in the middle of a character. A null list decodes to empty
    bytes; a null or out-of-vocabulary id fails the job.
    """
    decoded = map_column(
        lambda rows: {"bytes": tokenizer.decode(rows)}, "bytes binary", F.col(ids_col)
    )
    return encoded.withColumn("decoded", decoded["bytes"])


def encode_and_decode(text: Column, tokenizer: Tokenizer) -> Column:
    """Return a struct of a text's ``token_ids`` and their ``decoded`` bytes, computed in one Python worker."""

    def round_trip(texts: pa.Array) -> dict[str, pa.Array]:
        ids = tokenizer.encode(texts)
        return {"token_ids": ids, "decoded": tokenizer.decode(ids)}

    return map_column(
        round_trip, "token_ids array<int>, decoded binary", text, 2 * SLICE_BYTES
    )


def encoded_length(text: Column, tokenizer: Tokenizer) -> Column:
    """Count the tokens in a text (0 for null) without sending the ids back to the JVM."""

    def count_tokens(texts: pa.Array) -> dict[str, pa.Array]:
        return {"n": pc.list_value_length(tokenizer.encode(texts))}

    return map_column(count_tokens, "n long", text, 2 * SLICE_BYTES)["n"]
