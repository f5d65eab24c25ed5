"""Task-local operations on word shingle sets: similarity sketches and exact Jaccard comparison."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa

from factorlake.llm.arrays import (
    first_occurrence_mask,
    hash_pair,
    factorize_rows,
    sizes_to_offsets,
    sizes_to_parent_indices,
    mix_hash64,
)
from factorlake.llm.texts import Texts, hash_strings

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = 12
MAX_SKETCH_SIZE = (1 << _ROUND_BITS - 1) - 1
# Maximum number of membership matrix cells materialized at once.
_MAX_MATRIX_CELLS = 1 << 22


def build_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's distinct shingles as rows of word ids, the text index of each row, and the vocabulary."""
    words = Texts.of(texts).ascii_lower().words()
    shingles, counts = words.shingles(width)
    set_ids = sizes_to_parent_indices(counts)
    is_first = first_occurrence_mask(
        factorize_rows(np.column_stack((set_ids.astype(np.int32), shingles)))
    )
    return shingles[is_first], set_ids[is_first], words.vocabulary


def hash_shingles(shingles: np.ndarray, vocabulary: pa.Array) -> np.ndarray:
    """Hash each shingle by its words, independent of their vocabulary ids. Padding (index -1) hashes to 0."""
    word_hashes = np.append(hash_strings(vocabulary), np.uint64(0))
    return reduce(hash_pair, (word_hashes[column] for column in shingles.T))


def compute_similarity_sketches(
    keys: np.ndarray, set_ids: np.ndarray, n_sets: int, size: int
) -> np.ndarray:
    """Compute a fast similarity sketch of ``size`` values for each set (Dahlgaard, Knudsen and Thorup, FOCS 2017).

    Each of the first ``size`` rounds hashes every key into one bin. Bins keep their minimum value, and values from
    earlier rounds are always smaller, so a set is done once all its bins are filled. Round ``size + i`` assigns every
    key to bin ``i``, so no bin stays empty. The probability that two sets match in a bin is their Jaccard similarity.
    """
    sketches = np.full((n_sets, size), _EMPTY_BIN, np.uint64)
    next_round = 0
    while len(keys):
        # Run rounds in batches: small sets need many, and extra rounds do not change a completed sketch.
        rounds = np.arange(
            next_round, min(next_round + 1 + next_round // 3, 2 * size), dtype=np.uint64
        )
        hashes = mix_hash64(keys[:, None] ^ mix_hash64(rounds))
        bins = np.where(
            rounds < size, (hashes & 0xFFFFFFFF) * size >> 32, rounds - size
        ).view(np.int64)
        values = rounds << 64 - _ROUND_BITS | hashes >> _ROUND_BITS
        np.minimum.at(
            sketches.reshape(-1),
            (set_ids[:, None] * size + bins).ravel(),
            values.ravel(),
        )
        has_empty_bins = (sketches == _EMPTY_BIN).any(axis=1)[set_ids]
        keys = keys[has_empty_bins]
        set_ids = set_ids[has_empty_bins]
        next_round = next_round + len(rounds)
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute an LSH key for each band of each sketch, seeding the hash with the band index."""
    banded = sketches.reshape(len(sketches), n_bands, -1)
    return reduce(
        hash_pair,
        np.moveaxis(banded, 2, 0),
        np.tile(np.arange(n_bands, dtype=np.uint64), (len(banded), 1)),
    )


def find_similar_components(
    shingles: np.ndarray, set_ids: np.ndarray, n_sets: int, threshold: Fraction
) -> np.ndarray:
    """Label each set with the lowest index in its connected component, linking pairs with similarity >= ``threshold``.

    Expects a small number of non-empty sets. Intersection sizes are exact: the membership matrix is multiplied by its
    transpose, restricted to the shingles shared by some but not all sets.
    """
    shingle_ids = factorize_rows(shingles)
    doc_freq = np.bincount(shingle_ids)
    intersections = np.full((n_sets, n_sets), np.count_nonzero(doc_freq == n_sets))
    is_partly_shared = (doc_freq > 1) & (doc_freq < n_sets)
    rows = set_ids[is_partly_shared[shingle_ids]]
    columns = (np.cumsum(is_partly_shared) - 1)[
        shingle_ids[is_partly_shared[shingle_ids]]
    ]
    n_columns = np.count_nonzero(is_partly_shared)
    step = _MAX_MATRIX_CELLS // n_sets
    for start in range(0, n_columns, step):
        in_chunk = (columns >= start) & (columns < start + step)
        membership = np.zeros((n_sets, min(step, n_columns - start)), np.float32)
        membership[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (membership @ membership.T).astype(np.int64)

    sizes = np.bincount(set_ids, minlength=n_sets)
    is_similar = threshold.denominator * intersections >= threshold.numerator * (
        sizes[:, None] + sizes - intersections
    )
    roots = np.arange(n_sets)
    while True:
        min_roots = np.minimum(roots, np.where(is_similar, roots, n_sets).min(axis=1))
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]


def build_parity_bitmaps(
    keys: np.ndarray, set_ids: np.ndarray, n_bytes: np.ndarray
) -> Texts:
    """Build a bitmap of ``n_bytes`` bytes for each set, where a bit is 1 if an odd number of its keys hash to it."""
    offsets = sizes_to_offsets(n_bytes)
    bits = 8 * offsets[set_ids] + (mix_hash64(keys) >> 1).view(np.int64) % (
        8 * n_bytes[set_ids]
    )
    bitmaps = np.zeros(offsets[-1], np.uint8)
    np.bitwise_xor.at(bitmaps, bits >> 3, (1 << (bits & 7)).astype(np.uint8))
    return Texts(bitmaps, offsets)


def find_candidate_components(
    bitmaps: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Label each set with its component's lowest index, linking ``left``/``right`` pairs that pass the bitmap filter.

    Bitmap Hamming distance is a lower bound on the size of the symmetric difference (Sandes, Teodoro and Melo, 2020).
    """

    def to_sign_vectors(set_ids: np.ndarray) -> np.ndarray:
        return np.where(
            np.unpackbits(bitmaps[set_ids], axis=1), np.float32(1), np.float32(-1)
        )

    # Each differing bit lowers the dot product of the sign vectors by 2. The last term allows for rounding error.
    tolerance = (
        2 * sizes * float((1 - threshold) / (1 + threshold))
        - 4 * bitmaps.shape[1]
        + 0.03
    ).astype(np.float32)
    roots = np.arange(len(bitmaps))
    right_signs = to_sign_vectors(right).T
    for chunk in np.array_split(
        left, len(left) * max(len(right), len(right_signs)) // _MAX_MATRIX_CELLS + 1
    ):
        is_candidate = (
            to_sign_vectors(chunk) @ right_signs + tolerance[right]
            >= -tolerance[chunk, None]
        )
        for row in np.flatnonzero(is_candidate.sum(axis=1) > np.isin(chunk, right)):
            linked_roots = np.append(roots[right[is_candidate[row]]], roots[chunk[row]])
            if linked_roots.min() < linked_roots.max():
                roots[np.isin(roots, linked_roots)] = linked_roots.min()
    return roots
