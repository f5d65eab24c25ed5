"""Exact substring deduplication by suffix ranking, keeping each long passage's first occurrence (Lee et al., ACL 2022)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    sizes_to_parent_indices,
    sums,
)
from factorlake.llm.kernels import (
    Columns,
    lists,
    numbers,
    map_slices,
    map_sorted_groups,
)
from factorlake.llm.prefix_doubling import double_prefixes, explode_runs
from factorlake.llm.repeat_regions import SEED_BYTES, compute_seed_ranks
from factorlake.llm.texts import Texts
from factorlake.session import hint_broadcast_if_small
from factorlake.workspace import Workspace

_MAX_DOC_ID = 2**63 - 1
_SPANS_SCHEMA = "spans array<struct<start: int, end: int>>"
# Texts are under 2^31 bytes, so the high bits of a start offset are free to distinguish texts with the same id.
_TEXT_BITS = 31


def _hash_base_offset(text: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 33), _TEXT_BITS)


def _find_duplicate_spans(runs: pa.RecordBatch, window: int) -> Columns:
    """Merge overlapping or adjacent windows that duplicate an earlier window into spans, returning one row per text."""
    doc, _, start, length, rank_doc, rank_start = explode_runs(runs)
    is_duplicate = (rank_doc != doc) | (rank_start != start)
    doc, length, (text_hash, start) = (
        doc[is_duplicate],
        length[is_duplicate],
        np.divmod(start[is_duplicate], 1 << _TEXT_BITS),
    )
    is_new_text = run_start_mask(doc, text_hash)
    text_offset = np.cumsum(is_new_text) << 32
    # With starts and ends sorted independently, a new span begins wherever a start exceeds the previous end.
    start, end = np.sort(text_offset + start), np.sort(
        text_offset + start + length + window - 1
    )
    is_new_span = is_new_text | (start > np.roll(end, 1))
    spans = pa.StructArray.from_arrays(
        [
            (start - text_offset)[is_new_span],
            (end - text_offset)[np.roll(is_new_span, -1)],
        ],
        ["start", "end"],
    )
    offsets = np.append(np.flatnonzero(is_new_text[is_new_span]), len(spans))
    return {
        "doc": doc[is_new_text],
        "origin": text_hash[is_new_text] << _TEXT_BITS,
        "spans": lists(spans, offsets),
    }


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["bytes"])
    spans = batch["spans"].flatten()
    span_counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
    start, end = numbers(spans, "start", "end")
    boundaries = (
        np.column_stack((start, end))
        + texts.offsets[sizes_to_parent_indices(span_counts), None]
    ).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(texts.data)),
    )
    n_removed = sums(end - start, sizes_to_offsets(span_counts))
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": texts.sizes,
        "spans": lists(spans, sizes_to_offsets(span_counts)),
        "kept_bytes": Texts(
            texts.data[keep_mask], sizes_to_offsets(texts.sizes - n_removed)
        ).to_arrow(),
    }


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, block_bytes: int = 1 << 20
) -> DataFrame:
    """Remove repeated passages, returning ``(doc_id, n_bytes, spans, kept_bytes)`` for each ``(doc_id, text)`` row.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-byte substring that also occurs earlier, in a
    document with a smaller id or in the same document. Matches use the original input and never cross documents.
    ``spans`` holds the maximal removed ranges, with exclusive ends. ``kept_bytes`` holds the remaining bytes, which may
    include partial characters; use ``make_valid_utf8`` to convert it back to text. ``block_bytes`` bounds per-task
    memory and does not affect the result.

    Null texts are treated as empty. Rows with the same id and text count as one document and get the same result.
    Different texts with the same id are ordered by hash, and null ids sort last. Other columns are ignored, and empty
    input produces empty output.
    """
    if min_bytes < SEED_BYTES:
        raise ValueError(f"Passages must have at least {SEED_BYTES} bytes.")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("bytes")
    )
    texts = texts.withColumns(
        {
            "doc": F.coalesce("doc_id", F.lit(_MAX_DOC_ID)),
            "origin": _hash_base_offset(F.col("bytes")),
        }
    )
    with Workspace(docs.sparkSession) as workspace:
        runs = double_prefixes(
            compute_seed_ranks(texts, min_bytes, block_bytes, workspace),
            SEED_BYTES,
            min_bytes,
            workspace,
        )
        runs = runs.withColumn(
            "origin", F.col("region") - F.col("region") % (1 << _TEXT_BITS)
        )
        find_spans = partial(_find_duplicate_spans, window=min_bytes)
        schema = f"doc long, origin long, {_SPANS_SCHEMA}"
        duplicate_spans = hint_broadcast_if_small(
            workspace.result(
                map_sorted_groups(runs, find_spans, schema, ["doc", "origin"], [])
            )
        )
    texts_with_spans = texts.join(duplicate_spans, ["doc", "origin"], "left").select(
        "doc_id", "bytes", "spans"
    )
    return map_slices(
        texts_with_spans,
        _remove_spans,
        f"doc_id long, n_bytes long, {_SPANS_SCHEMA}, kept_bytes binary",
        "bytes",
    )
