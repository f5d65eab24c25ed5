"""The arithmetic of an inverted multi-index (Babenko and Lempitsky, CVPR 2012), as tasks apply it.

Each half of a unit vector has a codebook of its own, and the pair of nearest centroids is the vector's cell. The
squared distance from a query to a cell's centre is the sum of its distances to those two centroids.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorlake.llm.arrays import run_start_mask, factorize_rows

_LLOYD_ROUNDS = 12
# The most scores that are held at a time.
_SCORES_PER_BATCH = 1 << 18
# A matrix product adds in an order that depends on a row's place, so it decides nothing closer than this.
_ROUNDING_TOLERANCE = 1e-12


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors in double precision, padded with zeros to at least ``width`` components.

    Each is scaled by a power of two, which changes no digit of a cosine and keeps its squares from overflowing.
    """
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def _l2_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / _l2_norms(matrix)[:, None]


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, less the point's own squared length, which is the same for all centroids."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    parts = np.array_split(
        points, len(points) * len(centroids) // _SCORES_PER_BATCH + 1
    )
    return np.concatenate(
        [_distances(part, centroids).argmin(axis=1) for part in parts]
    )


def _k_means(points: np.ndarray, count: int) -> np.ndarray:
    """Lloyd's algorithm, started from the first points, which come in random order."""
    centroids = points[:count].copy()
    for _ in range(_LLOYD_ROUNDS):
        nearest = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        totals = np.zeros_like(centroids)
        np.add.at(totals, nearest, points)
        centroids[sizes > 0] = totals[sizes > 0] / sizes[sizes > 0, None]
    return centroids


class Codebooks(NamedTuple):
    """The centroids of the first and of the second half. Centroids ``i`` and ``j`` make the cell ``i * size + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> Codebooks:
        """At most ``size`` centroids for each half, from at least one vector."""
        return cls(
            *(
                _k_means(half, size)
                for half in np.array_split(_l2_normalize(sample), 2, axis=1)
            )
        )

    @property
    def size(self) -> int:
        return len(self.first)

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def _halves(self, matrix: np.ndarray) -> list[np.ndarray]:
        return np.split(
            _l2_normalize(matrix)[:, : self.width], [self.first.shape[1]], axis=1
        )

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        first, second = map(_find_nearest_centroids, self._halves(matrix), self)
        return first * self.size + second

    def traverse(self, vector: np.ndarray) -> Iterator[int]:
        """All cells, nearest first. The heap holds the next pair of each first centroid that has been reached."""
        distances = [
            part[0] for part in map(_distances, self._halves(vector[None]), self)
        ]
        rows, columns = (np.argsort(part, kind="stable").tolist() for part in distances)
        first, second = (np.sort(part).tolist() for part in distances)
        size = self.size
        heap = [(first[0] + second[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] * size + columns[j]
            if j + 1 < size:
                heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
            if j == 0 and i + 1 < size:
                heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))


def _top_k_per_group(
    groups: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int
) -> np.ndarray:
    """The rows of each group's best ``count`` distinct ids, by group and then best first; ties go to the smaller id."""
    order = np.lexsort((-scores, ids, groups))
    order = order[run_start_mask(groups[order], ids[order])]
    order = order[np.lexsort((-scores[order], groups[order]))]
    return order[
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) < count
    ]


class TopKAccumulator:
    """The ``count`` entries of largest cosine for each of some queries, among the entries that are offered to it."""

    def __init__(
        self, queries: np.ndarray, entries: np.ndarray, ids: np.ndarray, count: int
    ) -> None:
        self._query_lengths = _l2_norms(queries)
        self._entry_lengths = _l2_norms(entries)
        self._queries = queries[:, : entries.shape[1]]
        self._entries = entries
        self._ids = ids
        self._count = count
        # Of equal vectors, only those with the smallest ids can be on any list.
        self._eligible = np.zeros(len(ids), bool)
        self._eligible[
            _top_k_per_group(factorize_rows(entries), ids, np.zeros(len(ids)), count)
        ] = True
        self._floors = np.full(len(queries), -np.inf)
        self._pairs = [np.empty((2, 0), np.int64)]
        self._waiting = 0

    def offer(self, queries: np.ndarray, entries: np.ndarray) -> None:
        """Let the queries of these numbers meet the entries of those."""
        entries = entries[self._eligible[entries]]
        targets = (self._entries[entries] / self._entry_lengths[entries, None]).T
        for part in np.array_split(
            queries, len(queries) * len(entries) // _SCORES_PER_BATCH + 1
        ):
            scores = self._queries[part] @ targets / self._query_lengths[part, None]
            floors = self._floors[part]
            if len(entries) > self._count:
                floors = np.maximum(
                    floors, np.partition(scores, -self._count)[:, -self._count]
                )
            rows, columns = np.nonzero(scores >= floors[:, None] - _ROUNDING_TOLERANCE)
            self._pairs.append(np.stack((part[rows], entries[columns])))
            self._waiting += len(rows)
            if self._waiting > 4 * self._count * len(self._queries):
                self.settle()

    def _cosines(self, pairs: np.ndarray) -> np.ndarray:
        query, entry = pairs
        products = (self._queries[query] * self._entries[entry]).sum(axis=1)
        return products / (self._query_lengths[query] * self._entry_lengths[entry])

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The query, the entry and the cosine of every place on the lists so far."""
        pairs = np.concatenate(self._pairs, axis=1)
        parts = np.array_split(
            pairs,
            pairs.shape[1] * self._entries.shape[1] // _SCORES_PER_BATCH + 1,
            axis=1,
        )
        scores = np.concatenate([self._cosines(part) for part in parts])
        kept = _top_k_per_group(pairs[0], self._ids[pairs[1]], scores, self._count)
        (query, entry), scores = pairs[:, kept], scores[kept]
        last = np.arange(len(query)) - np.searchsorted(query, query) == self._count - 1
        self._floors[query[last]] = scores[last]
        self._pairs, self._waiting = [pairs[:, kept]], 0
        return query, entry, scores
