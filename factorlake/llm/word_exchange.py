"""Run one exchange clustering sweep over every word of an arbitrarily large vocabulary.

Each word is identified by a *key* that packs, from high to low bits, its hash, its class and space for a *cell*. A cell
encodes a successor class, a predecessor class or a self-loop. Each corpus block counts its cells, and these partial
counts are sharded by key. Each shard then reassigns its words to their best classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from factorlake.llm.arrays import run_start_mask
from factorlake.llm.kernels import Columns
from factorlake.llm.texts import hash_strings
from factorlake.llm.word_classes import x_log_x

CONTEXTS_SCHEMA = "shard long, cells binary, counts binary"
# Approximate number of words per shard.
WORDS_PER_SHARD = 50_000
_WORD_BATCH_SIZE = 256
_CELLS_PER_MERGE = 1 << 20


def _cell_bits(n_classes: int) -> int:
    return (2 * n_classes).bit_length()


def word_keys(words: pa.Array, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """Build each word's key from its hash and current class."""
    bits = _cell_bits(n_classes)
    return (hash_strings(words) << bits | classes.astype(np.uint64)) << bits


def count_sharded_contexts(
    words: pa.Array,
    classes: np.ndarray,
    tokens: np.ndarray,
    n_classes: int,
    n_shards: int,
) -> Columns:
    """Count contexts as ``CONTEXTS_SCHEMA`` columns. ``tokens`` indexes into ``words`` and must end with a boundary."""
    keys = word_keys(words, classes, n_classes)
    prev_tokens = np.roll(tokens, 1)
    classes = classes.astype(np.uint64)
    differs_from_prev = prev_tokens != tokens
    next_cells = keys[prev_tokens] | np.where(
        differs_from_prev, classes[tokens], 2 * n_classes
    )
    prev_cells = (keys[tokens] | n_classes + classes[prev_tokens])[differs_from_prev]
    cells, counts = np.unique(
        np.concatenate((next_cells, prev_cells)), return_counts=True
    )
    shards = ((cells >> 32) * n_shards >> 32).view(np.int64)
    offsets = [*np.flatnonzero(run_start_mask(shards)), len(cells)]
    packed = (
        [column[start:end].tobytes() for start, end in pairwise(offsets)]
        for column in (cells, counts.astype("u4"))
    )
    return dict(zip(("cells", "counts"), packed), shard=shards[offsets[:-1]])


def _sum_context_counts(rows: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
    def merge_counts(
        partials: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        cells, counts = map(np.concatenate, zip(*partials))
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        return unique_cells, np.bincount(inverse, counts)

    partials, n_buffered = [], 0
    for _, cells, counts in rows:
        partials.append((np.frombuffer(cells, np.uint64), np.frombuffer(counts, "u4")))
        if (n_buffered := n_buffered + len(partials[-1][0])) > _CELLS_PER_MERGE:
            partials, n_buffered = [merge_counts(partials)], 0
    return merge_counts(partials)


def exchange_gains(
    bigrams: np.ndarray, current_classes: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Return the log likelihood gain of moving each word to each class, holding all other words fixed.

    ``contexts`` holds each word's counts by cell. The class ``bigrams`` must include those counts.
    """
    next_counts, prev_counts, self_loops = np.split(
        contexts, [len(bigrams), 2 * len(bigrams)], axis=1
    )
    is_current = current_classes[:, None] == np.arange(len(bigrams))
    diagonal = bigrams.diagonal() - is_current * (
        next_counts + prev_counts + self_loops
    )
    gains = x_log_x(diagonal + next_counts + prev_counts + self_loops) + x_log_x(
        diagonal
    )
    for matrix, side_counts, opposite_counts in (
        (bigrams.T, next_counts, prev_counts),
        (bigrams, prev_counts, next_counts),
    ):
        word_idx, neighbour = np.nonzero(side_counts)
        counts = side_counts[word_idx, neighbour]
        same_class_idx = np.flatnonzero(neighbour == current_classes[word_idx])
        base_counts = matrix[neighbour]
        base_counts[np.arange(len(word_idx)), current_classes[word_idx]] -= counts
        base_counts[same_class_idx] -= (opposite_counts + is_current * self_loops)[
            word_idx[same_class_idx]
        ]
        starts = np.flatnonzero(run_start_mask(word_idx))
        gains[word_idx[starts]] += np.add.reduceat(
            x_log_x(base_counts + counts[:, None]) - x_log_x(base_counts), starts
        )
        gains -= x_log_x(diagonal + side_counts)
    word_counts = next_counts.sum(axis=1, keepdims=True) + self_loops
    class_counts = bigrams.sum(axis=1) - is_current * word_counts
    gains -= 2 * (x_log_x(class_counts + word_counts) - x_log_x(class_counts))
    return gains - gains[is_current][:, None]


def exchange_words(
    batches: Iterator[pa.RecordBatch], bigrams: np.ndarray, move_cost: float
) -> Iterator[Columns]:
    """Yield the ``key`` and ``target`` class of each word whose best move gains more than ``move_cost``.

    Class 0 is reserved for the boundary, so no word moves into or out of it.
    """
    bits = _cell_bits(len(bigrams))
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, shard_rows in groupby(rows, itemgetter(0)):
        cells, counts = _sum_context_counts(shard_rows)
        keys, word_idx = np.unique(cells >> bits << bits, return_inverse=True)
        cells, current_classes = (
            (values & (1 << bits) - 1).view(np.int64)
            for values in (cells, keys >> bits)
        )
        for start in range(0, len(keys), _WORD_BATCH_SIZE):
            word_slice = slice(start, start + _WORD_BATCH_SIZE)
            cell_slice = slice(
                *np.searchsorted(word_idx, [word_slice.start, word_slice.stop])
            )
            contexts = np.zeros((len(keys[word_slice]), 2 * len(bigrams) + 1))
            contexts[word_idx[cell_slice] - start, cells[cell_slice]] = counts[
                cell_slice
            ]
            gains = exchange_gains(bigrams, current_classes[word_slice], contexts)[
                :, 1:
            ]
            if (
                should_move := (gains.max(axis=1) > move_cost)
                & (current_classes[word_slice] != 0)
            ).any():
                yield {
                    "key": keys[word_slice][should_move].view(np.int64),
                    "target": 1 + gains.argmax(axis=1)[should_move],
                }
