"""Find candidate regions for long repeated substrings and compute the initial ranks of their positions.

Most positions in a corpus start a unique substring, and winnowing prunes them without sorting: a window's
fingerprint is the minimum hash of its half-length substrings, so equal windows have equal fingerprints.
The remaining ranges are *regions*. Windows with the same fingerprint share a partition key, ``home``, which is the
first document containing that fingerprint, so ranks only need to be consistent within one ``home``.

A position is ``(doc, start)``. A rank is also a position: the earliest known occurrence of the same bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm import arrays
from factorlake.llm.kernels import (
    Columns,
    numbers,
    map_partitions,
    map_slices,
    map_sorted_groups,
)
from factorlake.llm.prefix_doubling import RUN_SCHEMA, collect_shifts
from factorlake.llm.texts import Texts
from factorlake.session import repartition_for_skewed_join, hint_broadcast_if_small
from factorlake.workspace import Workspace

# Initial ranks compare a prefix (the seed) of two machine words.
SEED_BYTES = 16
# Texts are split into overlapping chunks of this many windows, which bounds the size of each row and region.
_CHUNK_BYTES = 1 << 17
_BLOCK_KEYS = ["home", "part"]
# One record per distinct seed in a block: its bytes, its first position, and its block-local id.
_SEED_DTYPE = np.dtype(
    [("bytes", f"S{SEED_BYTES}"), ("doc", "<i8"), ("start", "<i8"), ("number", "<i4")]
)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def _split_into_chunks(texts: DataFrame, window: int) -> DataFrame:
    last_start = F.length("bytes") - window
    exploded = texts.filter(last_start >= 0).withColumn(
        "offset", F.explode(F.sequence(F.lit(0), last_start, F.lit(_CHUNK_BYTES)))
    )
    chunk = F.col("bytes").substr(F.col("offset") + 1, F.lit(_CHUNK_BYTES + window - 1))
    return exploded.select(
        "doc", (F.col("origin") + F.col("offset")).alias("piece"), chunk.alias("bytes")
    )


def _winnow(pieces: pa.RecordBatch, window: int) -> Columns:
    """Return runs of consecutive windows with the same fingerprint, and the number of positions it was selected from."""
    texts = Texts.of(pieces["bytes"])
    words = np.ndarray(len(texts.data) - 7, "<u8", texts.data, strides=1)
    hashes = arrays.reduce_sliding_windows(
        arrays.mix_hash64(words), window // 2, arrays.hash_pair, span=8
    )
    indexed_hashes = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    min_hashes = arrays.reduce_sliding_windows(
        indexed_hashes, window - window // 2 + 1, np.minimum
    )

    row_starts = texts.offsets[:-1]
    row_ends = texts.offsets[1:] - window + 1
    is_boundary = np.append(arrays.run_start_mask(min_hashes), True)
    is_boundary[row_starts] = is_boundary[row_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    row = np.searchsorted(row_starts, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < row_ends[row]
    starts = boundaries[:-1][in_bounds]
    row = row[in_bounds]
    fingerprints = hashes[min_hashes[starts] & _LOW_32_MASK]
    run_starts = np.flatnonzero(arrays.run_start_mask(row, fingerprints))
    doc, chunk_start = numbers(pieces, "doc", "piece")
    return {
        "fingerprint": fingerprints[run_starts].view(np.int64),
        "doc": doc[row[run_starts]],
        "start": starts[run_starts] + (chunk_start - row_starts)[row[run_starts]],
        "windows": np.add.reduceat(np.diff(boundaries)[in_bounds], run_starts),
        "places": np.diff(run_starts, append=len(starts)),
    }


def _merge_window_runs(stretches: pa.RecordBatch, window: int) -> Columns:
    doc, chunk_start, start, n_windows, home = numbers(
        stretches, "doc", "piece", "start", "windows", "home"
    )
    end = start + n_windows
    first_rows = np.flatnonzero(
        arrays.run_start_mask(doc, chunk_start, home) | (start > np.roll(end, 1))
    )
    size = np.maximum.reduceat(end, first_rows) - start[first_rows] + window - 1
    return {
        "doc": doc[first_rows],
        "piece": chunk_start[first_rows],
        "region": start[first_rows],
        "home": home[first_rows],
        "size": size,
    }


def _find_candidate_regions(
    pieces: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Return ``(doc, piece, region, home, size)`` for each maximal run of candidate windows with the same ``home``."""
    schema = "fingerprint long, doc long, start long, windows int, places int"
    window_runs = workspace.table(
        map_slices(
            pieces, partial(_winnow, window=window), schema, "bytes", _CHUNK_BYTES // 2
        )
    )
    home_docs = window_runs.groupBy("fingerprint").agg(
        F.min("doc").alias("home"), F.sum("places").alias("places")
    )
    home_docs = workspace.table(home_docs.filter("places > 1").drop("places"))

    candidates = window_runs.join(home_docs, "fingerprint")
    candidates = candidates.selectExpr(
        "doc", f"start - start % {_CHUNK_BYTES} AS piece", "start", "windows", "home"
    )
    merge_runs = partial(_merge_window_runs, window=window)
    schema = "doc long, piece long, region long, home long, size int"
    regions = workspace.table(
        map_sorted_groups(candidates, merge_runs, schema, ["doc", "piece"], ["start"])
    )
    workspace.release(window_runs, home_docs)
    return regions


class _RegionBlock:
    """A sorted block of regions with the same ``home``, with a block-local id assigned to each distinct seed."""

    def __init__(self, regions: pa.StructArray) -> None:
        texts, (doc, region) = Texts.of(regions.field("bytes")), numbers(
            regions, "doc", "region"
        )
        is_first = arrays.run_start_mask(doc, region)
        seed_counts = texts.sizes[is_first] - SEED_BYTES + 1
        self._doc = doc[is_first]
        self._region = region[is_first]
        self.offsets = arrays.sizes_to_offsets(seed_counts)
        seeds = np.ndarray(
            len(texts.data) - SEED_BYTES + 1, f"V{SEED_BYTES}", texts.data, strides=1
        ).copy()
        self.seeds = (
            seeds[arrays.concat_ranges(texts.offsets[:-1][is_first], seed_counts)]
            .view(np.int64)
            .reshape(-1, 2)
        )
        self.numbers = arrays.factorize_rows(self.seeds)
        self.first = np.flatnonzero(arrays.first_occurrence_mask(self.numbers))

    def locate(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert block-relative positions to ``(doc, region, start)``."""
        row = self.offsets.searchsorted(positions, "right") - 1
        return (
            self._doc[row],
            self._region[row],
            self._region[row] + positions - self.offsets[row],
        )


def _partition_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Hash-partition each block's distinct seeds into ``parts`` buckets, with one payload per non-empty bucket."""
    for batch in batches:
        for home, part, n_parts, regions in zip(
            *numbers(batch, *_BLOCK_KEYS, "parts"), batch["regions"]
        ):
            block = _RegionBlock(regions.values)
            seeds, (doc, _, start) = block.seeds[block.first], block.locate(block.first)
            records = np.rec.fromarrays(
                [
                    seeds.view(_SEED_DTYPE["bytes"])[:, 0],
                    doc,
                    start,
                    np.arange(len(doc)),
                ],
                _SEED_DTYPE,
            )
            buckets = (
                arrays.mix_hash64(arrays.hash_pair(*seeds.view(np.uint64).T)).view(
                    np.int64
                )
                % n_parts
            )
            order = np.argsort(buckets)
            buckets, bucket_starts = np.unique(buckets[order], return_index=True)
            payloads = [
                bucket_records.tobytes()
                for bucket_records in np.split(records[order], bucket_starts[1:])
            ]
            yield {
                "home": [home] * len(bucket_starts),
                "bucket": buckets,
                "part": [part] * len(bucket_starts),
                "seeds": payloads,
            }


def _first_two_occurrences(seeds: list[np.ndarray]) -> np.ndarray:
    """Return each seed's first two occurrences, sorted. Two are enough to determine its rank and whether it repeats."""
    merged = np.concatenate(seeds)
    merged = merged[np.lexsort((merged["start"], merged["doc"], merged["bytes"]))]
    is_first = arrays.run_start_mask(merged["bytes"])
    return merged[is_first | np.roll(is_first, 1)]


def _resolve_seed_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Rank each bucket's seeds in a build pass and a probe pass, so a task only holds its distinct seeds in memory."""
    records = (row for batch in batches for row in batch.to_pylist())
    for (home, _, is_probe), rows in groupby(
        records, itemgetter("home", "bucket", "asks")
    ):
        if not is_probe:
            buffers, n_pending = [np.empty(0, _SEED_DTYPE)], 0
            for row in rows:
                buffers.append(np.frombuffer(row["seeds"], _SEED_DTYPE))
                if (n_pending := n_pending + len(buffers[-1])) > len(
                    buffers[0]
                ) + _CHUNK_BYTES:
                    buffers = [_first_two_occurrences(buffers)]
                    n_pending = 0
            seed_index = _first_two_occurrences(buffers)
            index_keys = seed_index["bytes"].copy()
            continue
        for row in rows:
            probe_seeds = np.frombuffer(row["seeds"], _SEED_DTYPE)
            start, end = (
                index_keys.searchsorted(probe_seeds["bytes"], side)
                for side in ("left", "right")
            )
            ranks = seed_index[start]
            ranks["number"] = probe_seeds["number"]
            yield {
                "home": [home],
                "part": [row["part"]],
                "ranks": [ranks[end - start > 1].tobytes()],
            }


def _find_repeated_seed_runs(
    block: _RegionBlock, agreed: list[bytes] | None
) -> tuple[np.ndarray, ...]:
    """Return ``doc, region, start, length, rank_doc, rank_start`` for runs of seeds that occur more than once."""
    (rank_doc, _, rank_start), is_repeated = (
        block.locate(block.first),
        np.bincount(block.numbers) > 1,
    )
    shared_ranks = np.frombuffer(b"".join(agreed or ()), _SEED_DTYPE)
    seed_ids = shared_ranks["number"]
    rank_doc[seed_ids], rank_start[seed_ids], is_repeated[seed_ids] = (
        shared_ranks["doc"],
        shared_ranks["start"],
        True,
    )
    # A run continues as long as both the seed ids and their ranks are consecutive.
    is_run_start = arrays.run_start_mask(
        rank_doc, rank_start - np.arange(len(is_repeated)), is_repeated
    )[block.numbers]
    is_run_start[1:] |= block.numbers[1:] != block.numbers[:-1] + 1
    is_run_start[block.offsets[:-1]] = True
    boundaries = np.append(np.flatnonzero(is_run_start), len(is_run_start))
    is_repeated_run = is_repeated[block.numbers[boundaries[:-1]]]
    start = boundaries[:-1][is_repeated_run]
    end = boundaries[1:][is_repeated_run]
    return (
        *block.locate(start),
        end - start,
        rank_doc[block.numbers[start]],
        rank_start[block.numbers[start]],
    )


def _rank_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        runs = map(
            _find_repeated_seed_runs,
            (_RegionBlock(regions.values) for regions in batch["regions"]),
            batch["agreed"].to_pylist(),
        )
        doc, region, start, length, rank_doc, rank_start = map(
            np.concatenate, zip(*runs)
        )
        position_columns = {
            "doc": doc,
            "region": region,
            "start": np.zeros_like(start),
            "length": length,
        }
        yield collect_shifts(
            position_columns | {"rank_doc": rank_doc, "rank_start": rank_start}, start
        )


def _shared_seed_ranks(blocks: DataFrame) -> DataFrame:
    """For each block of a multi-block ``home``, return the ranks of the seeds it shares with other blocks."""
    bucketed_seeds = map_partitions(
        blocks, _partition_seeds, "home long, bucket long, part long, seeds binary"
    )
    build_and_probe = bucketed_seeds.repartition("home", "bucket").withColumn(
        "asks", F.explode(F.lit([False, True]))
    )
    sorted_seeds = build_and_probe.sortWithinPartitions("home", "bucket", "asks")
    ranks = map_partitions(
        sorted_seeds, _resolve_seed_ranks, "home long, part long, ranks binary"
    )
    return ranks.groupBy(*_BLOCK_KEYS).agg(F.collect_list("ranks").alias("agreed"))


def compute_seed_ranks(
    texts: DataFrame, window: int, block_bytes: int, workspace: Workspace
) -> DataFrame:
    """Rank the positions in all potentially repeated windows by their first ``SEED_BYTES`` bytes.

    ``texts`` has columns ``(doc, origin, bytes)``, where ``origin`` is the text's base offset. Each ``home`` is split
    into blocks of about ``block_bytes`` that exchange only their distinct seeds, so this scales to any number of copies
    of a passage. Positions with a unique seed are omitted.
    """
    chunks = _split_into_chunks(texts, window)
    regions = _find_candidate_regions(chunks, window, workspace)
    block_counts = regions.groupBy("home").agg(
        F.ceil(F.sum("size") / block_bytes).alias("parts")
    )
    assigned_regions = regions.join(repartition_for_skewed_join(block_counts), "home")
    assigned_regions = workspace.table(
        assigned_regions.withColumn(
            "part", F.pmod(F.xxhash64("doc", "region"), "parts")
        )
    )
    region_bytes = F.col("bytes").substr(
        F.expr("int(region - piece + 1)"), F.col("size")
    )
    region_texts = chunks.join(
        hint_broadcast_if_small(assigned_regions), ["doc", "piece"]
    ).withColumn("bytes", region_bytes)
    sorted_regions = F.sort_array(F.collect_list(F.struct("doc", "region", "bytes")))
    blocks = workspace.table(
        region_texts.groupBy(*_BLOCK_KEYS, "parts").agg(sorted_regions.alias("regions"))
    )

    shared_ranks = workspace.table(_shared_seed_ranks(blocks.filter("parts > 1")))
    runs = workspace.table(
        map_partitions(
            blocks.join(shared_ranks, _BLOCK_KEYS, "left"), _rank_blocks, RUN_SCHEMA
        )
    )
    workspace.release(regions, assigned_regions, blocks, shared_ranks)
    return runs
