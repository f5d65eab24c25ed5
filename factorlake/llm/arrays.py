"""NumPy helpers for ragged arrays, shared by the kernels that run on executors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with SplitMix64."""
    values = values + _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    mixed = left * _GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    mixed += right
    mixed *= _MULTIPLIERS[0]
    return mixed


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray], span: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``width`` positions in O(log width) steps.

    Each input value already covers ``span`` positions.
    """
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flattened array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment defined by ``offsets``. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Assign each distinct row a 0-based code in order of first appearance. Rows are compared exactly."""
    matrix = np.ascontiguousarray(matrix)
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.reshape(-1))]
    )
    return rows.dictionary_encode().indices.to_numpy()


def first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first occurrence of each code from :func:`factorize_rows`."""
    return run_start_mask(np.maximum.accumulate(codes))


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` selecting positions in any of the half-open intervals."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0
