"""Suffix ranking by distributed prefix doubling with discarding (Manber and Myers 1993; Dementiev et al. 2008).

Positions with the same h-byte prefix have the same rank. Each round pairs the rank of a position with the rank h bytes
ahead, Spark sorts the pairs, and equal pairs get the same new rank, which then represents 2h bytes. Positions with a
unique pair are discarded.

The rank of a string is the position of its first occurrence. Within a repeated substring, positions and ranks therefore
increase together, so one row encodes a whole *run*: position ``start + shift + i`` has the rank
``(rank_doc, rank_start + i)`` for every ``i`` below ``length``. A run that recurs within a region has several
``shifts``. The encoding is lossless, and the row count scales with the number of repeats instead of their size in bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.arrays import (
    run_start_mask,
    first_occurrence_mask,
    factorize_rows,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from factorlake.llm.kernels import Columns, lists, numbers, map_sorted_groups
from factorlake.operators.tables import project_output
from factorlake.workspace import Workspace

RUN_SCHEMA = "doc long, region long, start long, length long, rank_doc long, rank_start long, shifts array<long>"

# Runs of pairs are split where their left rank crosses a multiple of this size. Equal pairs then fall in the same cell,
# and a cell has at most _CELL_SIZE² / 2 distinct runs, however many duplicates the corpus contains.
_CELL_SIZE = 256
# For x in [lo, hi), position x + shift has the left rank (left_doc, x) and the right rank (right_doc, x + gap).
_CELL_KEYS = ["left_doc", "cell", "right_doc", "gap"]
_CELL_SCHEMA = "left_doc long, cell long, right_doc long, gap long"


def collect_shifts(columns: Columns, shifts: np.ndarray) -> Columns:
    """Group by ``columns`` and collect each group's ``shifts`` into a list, preserving input order."""
    group_ids = factorize_rows(np.column_stack(list(columns.values())))
    is_first = first_occurrence_mask(group_ids)
    grouped_shifts = shifts[np.argsort(group_ids, kind="stable")]
    distinct = {name: values[is_first] for name, values in columns.items()}
    return distinct | {
        "shifts": lists(grouped_shifts, sizes_to_offsets(np.bincount(group_ids)))
    }


def explode_runs(runs: pa.RecordBatch) -> list[np.ndarray]:
    """Explode runs to one row per shift, returning ``doc, region, start + shift, length, rank_doc, rank_start``."""
    parent_rows = sizes_to_parent_indices(runs["shifts"].value_lengths().to_numpy())
    columns = [
        values[parent_rows]
        for values in numbers(
            runs, "doc", "region", "start", "length", "rank_doc", "rank_start"
        )
    ]
    columns[2] += runs["shifts"].flatten().to_numpy()
    return columns


def _pair_runs(runs: pa.RecordBatch, offset: int) -> Columns:
    """Self-join the runs of complete regions, pairing each position's rank with the rank ``offset`` bytes ahead."""
    doc, region, start, *rest = explode_runs(runs)
    position = np.cumsum(run_start_mask(doc, region)) << 32 | start - region
    order = np.argsort(position, kind="stable")
    position, start, length, rank_doc, rank_start = (
        values[order] for values in (position, start, *rest)
    )
    rank_delta = rank_start - start
    first = np.flatnonzero(
        run_start_mask(rank_doc, rank_delta, position - (np.cumsum(length) - length))
    )
    begin = position[first]
    end = begin + np.add.reduceat(length, first)

    first_overlap = np.searchsorted(end - offset, begin, "right")
    n_overlaps = np.searchsorted(begin - offset, end) - first_overlap
    left = sizes_to_parent_indices(n_overlaps)
    right = concat_ranges(first_overlap, n_overlaps)
    left_rank_delta = (rank_start[first] - begin)[left]
    lo = np.maximum(begin[left], begin[right] - offset) + left_rank_delta
    hi = np.minimum(end[left], end[right] - offset) + left_rank_delta

    n_cells = (hi - 1) // _CELL_SIZE - lo // _CELL_SIZE + 1
    pair_idx = sizes_to_parent_indices(n_cells)
    cell = concat_ranges(lo // _CELL_SIZE, n_cells)
    left = first[left[pair_idx]]
    right = first[right[pair_idx]]
    pairs = {
        "left_doc": rank_doc[left],
        "cell": cell,
        "right_doc": rank_doc[right],
        "gap": offset + rank_delta[right] - rank_delta[left],
        "lo": np.maximum(lo[pair_idx], cell * _CELL_SIZE),
        "hi": np.minimum(hi[pair_idx], (cell + 1) * _CELL_SIZE),
        "doc": doc[left],
        "region": region[left],
    }
    return collect_shifts(pairs, -rank_delta[left])


def _find_first_occurrences(shapes: pa.RecordBatch) -> Columns:
    """For each rank pair that occurs at least twice, find the first run in sort order that contains it."""
    *key, lo, hi, doc, shift, copies = numbers(
        shapes, *_CELL_KEYS, "lo", "hi", "doc", "shift", "copies"
    )
    cell_offset = 2 * _CELL_SIZE * np.cumsum(run_start_mask(*key)) - key[1] * _CELL_SIZE
    endpoints, inverse = np.unique(
        np.concatenate((lo + cell_offset, hi + cell_offset)), return_inverse=True
    )
    begin, end = np.split(inverse, 2)
    run, interval = sizes_to_parent_indices(end - begin), concat_ranges(
        begin, end - begin
    )
    first_run = np.full(len(endpoints), len(lo))
    np.minimum.at(first_run, interval, run)
    first_run[np.bincount(interval, copies[run], len(endpoints)) < 2] = len(lo)

    boundaries = np.flatnonzero(run_start_mask(first_run))
    is_repeated = first_run[boundaries[:-1]] < len(lo)
    begin = boundaries[:-1][is_repeated]
    end = boundaries[1:][is_repeated]
    run = first_run[begin]
    return {
        **{name: column[run] for name, column in zip(_CELL_KEYS, key)},
        "owned_lo": endpoints[begin] - cell_offset[run],
        "owned_hi": endpoints[end] - cell_offset[run],
        "rank_doc": doc[run],
        "rank_shift": shift[run],
    }


def _rerank(pairs: DataFrame) -> DataFrame:
    first_position = F.min(F.struct("doc", F.array_min("shifts").alias("shift"))).alias(
        "first"
    )
    distinct_runs = pairs.groupBy(*_CELL_KEYS, "lo", "hi").agg(
        first_position, F.sum(F.size("shifts")).alias("copies")
    )
    distinct_runs = distinct_runs.select(*_CELL_KEYS, "lo", "hi", "first.*", "copies")
    schema = (
        f"{_CELL_SCHEMA}, owned_lo long, owned_hi long, rank_doc long, rank_shift long"
    )
    first_occurrences = map_sorted_groups(
        distinct_runs, _find_first_occurrences, schema, _CELL_KEYS, ["doc", "shift"]
    )
    lo = F.greatest("lo", "owned_lo")
    hi = F.least("hi", "owned_hi")
    ranked = pairs.join(first_occurrences, _CELL_KEYS).filter(lo < hi)
    runs = ranked.withColumns(
        {"start": lo, "length": hi - lo, "rank_start": lo + F.col("rank_shift")}
    )
    return project_output(runs, RUN_SCHEMA)


def double_prefixes(
    runs: DataFrame, prefix_length: int, target_length: int, workspace: Workspace
) -> DataFrame:
    """Extend ``RUN_SCHEMA`` ranks from ``prefix_length`` to ``target_length`` bytes, discarding unique positions.

    Positions are paired only within their region, so no substring crosses a region boundary. The last round uses a
    shorter offset, with overlapping halves, to reach ``target_length`` exactly.
    """
    pairs = None
    while prefix_length < target_length:
        offset = min(prefix_length, target_length - prefix_length)
        schema = f"{_CELL_SCHEMA}, lo long, hi long, doc long, region long, shifts array<long>"
        next_pairs = map_sorted_groups(
            runs,
            partial(_pair_runs, offset=offset),
            schema,
            ["doc", "region"],
            ["start"],
        )
        prev_pairs = pairs
        pairs = workspace.table(next_pairs)
        if prev_pairs is not None:
            workspace.release(prev_pairs)
        runs = _rerank(pairs)
        prefix_length = prefix_length + offset
        if pairs.isEmpty():
            break
    return runs
