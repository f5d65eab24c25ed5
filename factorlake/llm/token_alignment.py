"""Align the output of two tokenizers on the same texts, for cross-tokenizer model distillation.

Tokens of A and B whose byte ranges overlap are *linked*. A *group* is a connected component of links, and ends at a
token boundary shared by both sides. Each token points to the rightmost token it overlaps. Pointer jumping then resolves
every token to the last token of its group, in a number of steps logarithmic in the group size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorlake.functions.columns import quoted
from factorlake.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from factorlake.llm.byte_tokenizers import ByteTokenizer, JointEncoder, Tokens
from factorlake.llm.kernels import (
    Columns,
    lists,
    map_partitions,
    map_column,
    iter_slices,
    unique_column_name,
)
from factorlake.llm.texts import Texts
from factorlake.workspace import Workspace

# Maximum number of id pairs to broadcast.
BROADCAST_PAIRS = 1_000_000
# A packed token is a 32-bit integer: the id, a flag for side B, and a flag for the last token of its side in the group.
_IS_B, _IS_LAST, _MARK_BITS = 2, 1, 2
_ALIGNMENT_SCHEMA = "n_a long, n_b long, n_groups long, packed binary"
_TEXT_SLICE_BYTES = 3 << 20


class TokenizerPair(NamedTuple):
    """The two tokenizers to align."""

    a: ByteTokenizer
    b: ByteTokenizer


class Alignment(NamedTuple):
    """Aligned ``documents``, token id ``pairs`` as ``(a_id, b_id, n_docs, is_best)``, and per-document ``support``.

    ``key`` names the join key between ``documents`` and ``support``. Documents without tokens have no support row.
    """

    documents: DataFrame
    pairs: DataFrame
    support: DataFrame
    key: str

    def select(self, *columns: Column | str) -> DataFrame:
        """Return ``columns`` and support metrics per document, projecting first to avoid shuffling other columns."""
        metric_cols = self.support.drop(self.key).columns
        projected = self.documents.select(self.key, *columns).drop(*metric_cols)
        return (
            projected.join(self.support, self.key, "left")
            .fillna(0, metric_cols)
            .drop(self.key)
        )


def label_groups(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based group index of each A and B token, given their end offsets in the same byte sequence."""
    a_idx = np.arange(len(a_ends))
    rightmost_b = np.searchsorted(b_ends, a_ends)
    rightmost_a = np.searchsorted(a_ends, b_ends)
    # The last A and B tokens of a group would form a cycle, so point the A token at itself.
    is_terminal = b_ends[rightmost_b] == a_ends
    successor = np.concatenate(
        (np.where(is_terminal, a_idx, len(a_idx) + rightmost_b), rightmost_a)
    )
    while not np.array_equal(next_successor := successor[successor], successor):
        successor = next_successor
    labels = (np.cumsum(is_terminal) - 1)[successor]
    return labels[: len(a_idx)], labels[len(a_idx) :]


def link_tokens(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B indices of all overlapping token pairs."""
    first_b = np.searchsorted(b_ends, a_ends - np.diff(a_ends, prepend=0), "right")
    counts = np.searchsorted(b_ends, a_ends) - first_b + 1
    return sizes_to_parent_indices(counts), concat_ranges(first_b, counts)


def _pack_alignment(
    a: Tokens, b: Tokens, tokenizers: TokenizerPair
) -> list[pa.Array | np.ndarray]:
    labels = label_groups(
        np.cumsum(tokenizers.a.sizes[a.ids]), np.cumsum(tokenizers.b.sizes[b.ids])
    )
    a_bounds, b_bounds = (sizes_to_offsets(np.bincount(side)) for side in labels)
    packed = np.empty(len(a.ids) + len(b.ids), "<i4")
    packed[np.arange(len(a.ids)) + b_bounds[labels[0]]] = a.ids << _MARK_BITS
    packed[np.arange(len(b.ids)) + a_bounds[labels[1] + 1]] = (
        b.ids << _MARK_BITS | _IS_B
    )
    packed[
        np.concatenate((a_bounds[1:] + b_bounds[:-1], a_bounds[1:] + b_bounds[1:])) - 1
    ] |= _IS_LAST
    counts = map(np.diff, (a.offsets, b.offsets, np.searchsorted(a_bounds, a.offsets)))
    return [
        *counts,
        Texts(packed.view(np.uint8), 4 * (a.offsets + b.offsets))
        .to_arrow()
        .cast(pa.binary()),
    ]


def unpack_tokens(column: pa.Array) -> Tokens:
    """View a binary column of packed alignments as 32-bit integers."""
    data, offsets = Texts.of(column)
    return Tokens(data.view("<i4"), offsets // 4)


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Replace ``text`` with token and group counts and a ``packed`` alignment, which :func:`unpack_groups` decodes.

    One binary value per text is several times faster to write and read than arrays of tokens.
    """
    alignment_schema = StructType.fromDDL(_ALIGNMENT_SCHEMA)
    passthrough = docs.drop("text", *alignment_schema.names)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = JointEncoder(tokenizers)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch.column(0), _TEXT_SLICE_BYTES)
        ):
            pa.default_memory_pool().release_unused()
            for rows, encodings in encoder.encode(chunk.column(0)):
                columns = [
                    *chunk[rows].columns[1:],
                    *_pack_alignment(*encodings, tokenizers),
                ]
                yield pa.record_batch(
                    columns, [*chunk.column_names[1:], *alignment_schema.names]
                )

    return docs.select("text", *map(quoted, passthrough.columns)).mapInArrow(
        align_batches, StructType([*passthrough.schema, *alignment_schema])
    )


def unpack_groups(packed: Column) -> Column:
    """Decode a packed alignment into an array of groups, each with token id arrays ``a`` and ``b``."""

    def decode_groups(column: pa.Array) -> Columns:
        tokens, offsets = unpack_tokens(column)
        bounds = np.append(0, np.flatnonzero(tokens & _IS_LAST) + 1)
        id_lists = lists(tokens >> _MARK_BITS, bounds)
        groups = pa.StructArray.from_arrays(
            [id_lists.take(np.arange(side, len(id_lists), 2)) for side in (0, 1)], "ab"
        )
        return {"groups": lists(groups, np.searchsorted(bounds, offsets) // 2)}

    return map_column(
        decode_groups, "groups array<struct<a: array<int>, b: array<int>>>", packed
    )["groups"]


class _LinkExtractor(NamedTuple):
    """Reconstructs the links of aligned documents from token byte lengths. Each id pair is encoded as one integer."""

    a_bytes: np.ndarray
    b_bytes: np.ndarray

    def distinct(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each slice's document keys, plus the document index, pair and link count per (document, pair)."""
        n_pairs = len(self.a_bytes) * len(self.b_bytes)
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["packed"])
        ):
            tokens, n_a = unpack_tokens(chunk["packed"]).ids, chunk["n_a"].to_numpy()
            a_ids, b_ids = (
                (tokens[tokens & _IS_B == side] >> _MARK_BITS).astype(np.int64)
                for side in (0, _IS_B)
            )
            a_idx, b_idx = link_tokens(
                np.cumsum(self.a_bytes[a_ids]), np.cumsum(self.b_bytes[b_ids])
            )
            doc_idx = sizes_to_parent_indices(n_a)[a_idx]
            pairs = a_ids[a_idx] * len(self.b_bytes) + b_ids[b_idx]
            doc_pairs, link_counts = np.unique(
                doc_idx * n_pairs + pairs, return_counts=True
            )
            yield chunk["key"].to_numpy(), *np.divmod(doc_pairs, n_pairs), link_counts

    def by_document(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keys, doc_idx, pairs, link_counts in self.distinct(batches):
            offsets = np.searchsorted(doc_idx, np.arange(len(keys) + 1))
            yield {
                "key": keys,
                "pairs": lists(pairs, offsets),
                "times": lists(link_counts, offsets),
            }

    def by_pair(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, _, pairs, _ in self.distinct(batches):
            yield dict(zip(("pair", "n_docs"), np.unique(pairs, return_counts=True)))


def _count_pairs(packed_docs: DataFrame, extractor: _LinkExtractor) -> DataFrame:
    """Count the documents containing each pair. Each ``a_id`` window partition is bounded by B's vocabulary size."""
    partial_counts = map_partitions(
        packed_docs, extractor.by_pair, "pair long, n_docs long"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    b_vocab_size = len(extractor.b_bytes)
    decoded = counts.selectExpr(
        "pair",
        f"int(pair div {b_vocab_size}) as a_id",
        f"int(pair % {b_vocab_size}) as b_id",
        "n_docs",
    )
    return decoded.withColumn(
        "is_best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
    )


def _join_pair_counts(
    doc_pairs: DataFrame, counts: DataFrame, broadcast_pairs: int
) -> DataFrame:
    """Join each document's pairs to their corpus counts, avoiding shuffle skew from hot keys.

    Up to ``broadcast_pairs`` of the most frequent pairs use a broadcast join. Only rows for the remaining
    low-frequency pairs are shuffled.
    """
    counts = counts.select("pair", "n_docs", "is_best")
    bit_length = F.length(F.bin("n_docs"))
    cumulative_pairs = 0
    for bits, n_pairs in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        cumulative_pairs += n_pairs
        if cumulative_pairs > broadcast_pairs:
            frequent = F.broadcast(counts.filter(bit_length > bits))
            rare = counts.filter(bit_length <= bits)
            rare_joined = doc_pairs.join(frequent, "pair", "left_anti").join(
                rare.hint("merge"), "pair"
            )
            return doc_pairs.join(frequent, "pair").unionByName(rare_joined)
    return doc_pairs.join(F.broadcast(counts), "pair")


def align_corpus(
    docs: DataFrame, tokenizers: TokenizerPair, broadcast_pairs: int = BROADCAST_PAIRS
) -> Alignment:
    """Align every text and compute the document frequency of each linked pair of token ids.

    ``is_best`` marks the pairs with the highest document frequency per ``a_id``, including ties. The documents are the
    output of :func:`align_tokens`. In a document's support row, ``n_links`` counts its links, ``n_best`` counts those
    with a best pair, and ``count_sum`` sums the pair document frequencies over all its links.

    Both tokenizers encode the text with a leading space and treat special token strings as plain text. A text that is
    null, empty, or not encoded losslessly by both has no tokens and zero counts. Texts are never truncated. Every row
    counts as a document, including duplicates and rows without an id. Input columns that collide with output columns
    are overwritten, and all others are preserved. Empty input returns no rows.
    """
    extractor = _LinkExtractor(tokenizers.a.sizes, tokenizers.b.sizes)
    key = unique_column_name(docs, "row")
    with Workspace(docs.sparkSession) as workspace:
        aligned = workspace.result(
            align_tokens(docs, tokenizers).withColumn(
                key, F.monotonically_increasing_id()
            )
        )
        packed_docs = aligned.select(F.col(key).alias("key"), "n_a", "packed")
        counts = workspace.result(_count_pairs(packed_docs, extractor))
        doc_pairs = map_partitions(
            packed_docs,
            extractor.by_document,
            "key long, pairs array<long>, times array<int>",
        )
        doc_pairs = doc_pairs.select(
            "key", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times")
        )
        aggregations = {
            "n_links": F.sum("times"),
            "n_best": F.sum(F.when(F.col("is_best"), F.col("times"))),
            "count_sum": F.sum(F.col("times") * F.col("n_docs")),
        }
        by_document = _join_pair_counts(doc_pairs, counts, broadcast_pairs).groupBy(
            F.col("key").alias(key)
        )
        support = workspace.result(
            by_document.agg(*(expr.alias(name) for name, expr in aggregations.items()))
        )
    return Alignment(aligned, counts.drop("pair"), support, key)
