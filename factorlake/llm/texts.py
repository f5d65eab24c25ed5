"""Store a batch of texts in one byte buffer and dictionary-encode its words, avoiding a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from factorlake.llm.arrays import sizes_to_offsets, concat_ranges

PADDING = -1


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text ``i`` has the words ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of word ids per shingle of ``width`` words, and the shingle count of each text.

        A text with at least one word but fewer than ``width`` yields a single row, right-padded with ``PADDING``.
        """
        counts = self.counts
        padded_offsets = sizes_to_offsets(counts + width)
        padded = np.full(padded_offsets[-1] + width, PADDING, np.int32)
        padded[concat_ranges(padded_offsets[:-1], counts)] = self.ids
        shingle_counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
        return (
            sliding_window_view(padded, width)[
                concat_ranges(padded_offsets[:-1], shingle_counts)
            ],
            shingle_counts,
        )


class Texts(NamedTuple):
    """A batch of UTF-8 texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column, treating nulls as empty strings."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def ascii_lower(self) -> Texts:
        """Lowercase the ASCII letters A-Z, leaving all other bytes unchanged."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return self._replace(data=self.data | is_upper.view(np.uint8) << 5)

    def words(self) -> Words:
        """Split on ASCII whitespace: space and the control characters from tab through carriage return."""
        return self.split(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def split(
        self, token_mask: np.ndarray, split_points: np.ndarray | None = None
    ) -> Words:
        """Extract maximal runs of bytes selected by ``token_mask``, split at text boundaries and ``split_points``."""
        same_token = np.zeros(len(token_mask) + 1, bool)
        same_token[1:-1] = token_mask[1:] & token_mask[:-1]
        same_token[
            (
                self.offsets
                if split_points is None
                else np.append(self.offsets, split_points)
            )
        ] = False
        starts = np.flatnonzero(token_mask & ~same_token[:-1])
        ends = np.flatnonzero(token_mask & ~same_token[1:]) + 1
        encoded = (
            self._replace(
                data=self.data[token_mask], offsets=sizes_to_offsets(ends - starts)
            )
            .to_arrow()
            .dictionary_encode()
        )
        return Words(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            np.searchsorted(starts, self.offsets),
            starts,
            ends,
        )


def hash_strings(column: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    strings = column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def to_strings(column: pa.Array) -> list[str]:
    """Decode a column to Python strings. Nulls become empty strings and invalid UTF-8 bytes become U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in column.cast(pa.large_binary()).to_pylist()
    ]
