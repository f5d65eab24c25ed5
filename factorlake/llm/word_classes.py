"""Induce word classes by distributed exchange clustering (Kneser and Ney 1993; Uszkoreit and Brants, ACL 2008).

The items being clustered are *units* with integer ids, and their bigram counts are partitioned into shards. In each
iteration, every shard reassigns half of its units, one at a time, to the class that maximizes the likelihood of the
class bigram model. The class counts are then recomputed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.kernels import Columns, lists, numbers, map_partitions
from factorlake.workspace import Workspace

# The unit that separates texts. Class 0 is reserved for it.
BOUNDARY = 0
# Units are assigned to shards round-robin to spread out the frequent ones. A cell encodes a unit within the shard,
# a direction (successor or predecessor) and a neighbour.
BIGRAMS_SCHEMA = "shard long, cells array<int>, counts array<long>"
_UNITS_PER_SHARD = 64
# Shard counts are aggregated in two stages: within groups of this many input partitions, then across groups.
_FAN_IN = 64


def _shard_count(n_units: int) -> int:
    return -(-n_units // _UNITS_PER_SHARD)


def count_sharded_bigrams(units: np.ndarray, n_units: int) -> Columns:
    """Count bigrams per shard, returning ``BIGRAMS_SCHEMA`` columns. ``units`` must end with a boundary."""
    pairs, counts = np.unique(np.roll(units, 1) * n_units + units, return_counts=True)
    left, right = np.divmod(pairs, n_units)
    local_idx, shards = np.divmod(np.concatenate((left, right)), _shard_count(n_units))
    cells = 2 * local_idx * n_units + np.concatenate((right, n_units + left))
    order = np.argsort(shards.astype(np.uint16), kind="stable")
    shard_ids, starts = np.unique(shards[order], return_index=True)
    offsets = np.append(starts, len(cells))
    cells = cells[order]
    counts = np.tile(counts, 2)[order]
    return {
        "shard": shard_ids,
        "cells": lists(cells, offsets),
        "counts": lists(counts, offsets),
    }


def _iter_shard_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for shard, cells, counts in zip(
            *numbers(batch, "shard"), batch["cells"], batch["counts"]
        ):
            yield shard, cells.values.to_numpy(), counts.values.to_numpy()


def _sum_shard_counts(
    batches: Iterator[pa.RecordBatch], n_units: int
) -> Iterator[Columns]:
    for shard, rows in groupby(_iter_shard_rows(batches), key=lambda row: row[0]):
        total = np.zeros(2 * _UNITS_PER_SHARD * n_units, np.int64)
        for _, cells, counts in rows:
            total[cells] += counts
        cells = np.flatnonzero(total)
        yield {
            "shard": [shard],
            "cells": lists(cells, [0, len(cells)]),
            "counts": lists(total[cells], [0, len(cells)]),
        }


def _iter_context_counts(
    batches: Iterator[pa.RecordBatch], classes: np.ndarray, n_classes: int
) -> Iterator[tuple]:
    """Yield each shard's observed units with their successor class, predecessor class and self-loop counts."""
    for shard, cells, counts in _iter_shard_rows(batches):
        unit_side, neighbour = np.divmod(cells, len(classes))
        contexts = np.bincount(
            unit_side * n_classes + classes[neighbour],
            counts,
            2 * _UNITS_PER_SHARD * n_classes,
        )
        contexts = contexts.reshape(_UNITS_PER_SHARD, 2, n_classes)
        units = shard + _shard_count(len(classes)) * np.arange(_UNITS_PER_SHARD)
        is_self_loop = (unit_side % 2 == 0) & (units[unit_side // 2] == neighbour)
        self_loops = np.bincount(
            unit_side[is_self_loop] // 2, counts[is_self_loop], _UNITS_PER_SHARD
        )
        is_observed = contexts.any(axis=(1, 2))
        yield units[is_observed], contexts[is_observed, 0], contexts[
            is_observed, 1
        ], self_loops[is_observed]


def x_log_x(counts: np.ndarray) -> np.ndarray:
    """Compute ``x * log(x)`` element-wise, returning 0 for zero counts."""
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(bigrams: np.ndarray) -> float:
    """Compute the class-dependent part of the class bigram model's log likelihood."""
    return x_log_x(bigrams).sum() - 2 * x_log_x(bigrams.sum(axis=1)).sum()


def insertion_gains(
    bigrams: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the relative log likelihood gain of adding a unit to each class. ``bigrams`` must exclude that unit."""
    baseline = x_log_x(bigrams)
    diagonal = bigrams.diagonal()
    gains = (x_log_x(bigrams + next_counts) - baseline).sum(axis=1) + (
        x_log_x(bigrams + prev_counts[:, None]) - baseline
    ).sum(axis=0)
    gains += (
        x_log_x(diagonal + next_counts + prev_counts + self_loops) + baseline.diagonal()
    )
    gains -= x_log_x(diagonal + next_counts) + x_log_x(diagonal + prev_counts)
    class_counts = bigrams.sum(axis=1) + prev_counts
    return gains - 2 * (
        x_log_x(class_counts + next_counts.sum() + self_loops) - x_log_x(class_counts)
    )


def _count_class_bigrams(
    batches: Iterator[pa.RecordBatch], classes: np.ndarray, n_classes: int
) -> Iterator[Columns]:
    bigrams = np.zeros((n_classes, n_classes))
    for units, next_counts, _, _ in _iter_context_counts(batches, classes, n_classes):
        np.add.at(bigrams, classes[units], next_counts)
    yield {"n": bigrams.ravel()}


def _reassign_units(
    batches: Iterator[pa.RecordBatch],
    classes: np.ndarray,
    shared: np.ndarray,
    half: int,
) -> Iterator[Columns]:
    def update_bigrams(class_id: int, sign: int) -> None:
        bigrams[class_id] += sign * next_counts
        bigrams[:, class_id] += sign * prev_counts
        bigrams[class_id, class_id] += sign * self_loops

    for shard in _iter_context_counts(batches, classes, len(shared)):
        bigrams, moves = shared.copy(), {}
        for unit, next_counts, prev_counts, self_loops in zip(*shard):
            if unit != BOUNDARY and unit % 2 == half:
                next_counts[classes[unit]] -= self_loops
                prev_counts[classes[unit]] -= self_loops
                update_bigrams(classes[unit], -1)
                moves[unit] = (
                    1
                    + insertion_gains(bigrams, next_counts, prev_counts, self_loops)[
                        1:
                    ].argmax()
                )
                update_bigrams(moves[unit], 1)
        yield {"unit": list(moves), "target": list(moves.values())}


def exchange_classes(
    bigrams: DataFrame,
    n_units: int,
    n_classes: int,
    n_sweeps: int,
    workspace: Workspace,
) -> np.ndarray:
    """Assign each unit a class from a corpus's partial ``BIGRAMS_SCHEMA`` counts. Frequent units should have low ids.

    The first units start in singleton classes and the rest in the last class. Shards do not see each other's moves
    within an iteration, so the best assignment seen is returned, which is never worse than the initial one.
    """
    sum_counts = partial(_sum_shard_counts, n_units=n_units)
    for keys in (["shard", "source"], ["shard"]):
        partitioned = bigrams.withColumn(
            "source", F.floor(F.spark_partition_id() / _FAN_IN)
        ).repartition(*keys)
        bigrams = map_partitions(
            partitioned.sortWithinPartitions("shard"), sum_counts, BIGRAMS_SCHEMA
        )
    shards = workspace.table(bigrams)

    classes = np.minimum(np.arange(n_units), n_classes - 1)
    history = []
    for iteration in range(2 * n_sweeps + 1):
        partial_counts = map_partitions(
            shards,
            partial(_count_class_bigrams, classes=classes, n_classes=n_classes),
            "n double",
        )
        class_bigrams = (
            partial_counts.toArrow()["n"]
            .to_numpy()
            .reshape(-1, n_classes, n_classes)
            .sum(axis=0)
        )
        history.append((log_likelihood(class_bigrams), classes))
        if iteration < 2 * n_sweeps:
            reassign = partial(
                _reassign_units,
                classes=classes,
                shared=class_bigrams,
                half=iteration % 2,
            )
            moves = map_partitions(shards, reassign, "unit long, target long").toArrow()
            classes = classes.copy()
            classes[moves["unit"].to_numpy()] = moves["target"].to_numpy()
    return max(history, key=lambda entry: entry[0])[1]
