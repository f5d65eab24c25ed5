"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Each row is assigned to a cell. The cells are concatenated and partitioned into blocks, so a large cell spans many
blocks. A query probes the nearest non-empty cells and is routed only to their blocks, where their entries are reranked
by exact cosine similarity. The number of probes needed for a target recall is calibrated against brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.llm.arrays import (
    run_start_mask,
    first_occurrence_mask,
    factorize_rows,
    sizes_to_offsets,
    concat_ranges,
)
from factorlake.llm.kernels import (
    Columns,
    lists,
    numbers,
    map_partitions,
    map_column,
    map_slices,
)
from factorlake.llm.multi_index import Codebooks, TopKAccumulator, as_matrix
from factorlake.session import (
    hint_broadcast_if_small,
    get_shuffle_partitions,
    ensure_parallelism,
)
from factorlake.workspace import Workspace


@dataclass(frozen=True)
class IndexConfig:
    """Sizing parameters for an index and its training sample.

    Attributes:
        cell_rows: Target average number of rows per cell.
        max_centroids: Maximum codebook size. Its square bounds the size of the broadcast cell table.
        sample_rows: Maximum number of rows used to fit the codebooks, sampled by a hash of their ids.
        sample_values: Maximum total number of components in the sample, which shrinks it for high-dimensional vectors.
        trial_queries: Maximum number of distinct sample vectors used to measure recall.
        block_rows: Approximate maximum number of entries, and of queries, in one reranking group.
    """

    cell_rows: int = 16
    max_centroids: int = 1024
    sample_rows: int = 32_768
    sample_values: int = 1 << 23
    trial_queries: int = 256
    block_rows: int = 16_384


@dataclass(frozen=True)
class MultiIndex:
    """The indexed ``entries``, each with its ``cell`` and a random salt (``lot``), and the row count of each cell."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    trials: np.ndarray
    settings: IndexConfig


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    renamed = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.isnotnull(x) & (F.abs(x) < float("inf")))
    return renamed.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _select_top_k(scored: DataFrame, partition_col: str, k: int) -> DataFrame:
    window = Window.partitionBy(partition_col).orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def build_index(
    vectors: DataFrame,
    settings: IndexConfig = IndexConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> MultiIndex:
    """Fit the codebooks on a bounded sample and index every valid row, without a shuffle."""
    valid_rows = _filter_valid_vectors(vectors, id_col, vector_col)
    n_rows, width = valid_rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = np.ones((1, 2))
    if n_rows:
        id_hash = F.xxhash64("vec_id")
        sample_size = min(settings.sample_rows, settings.sample_values // width + 1)
        sampled = valid_rows.filter(
            F.pmod(id_hash, F.lit(n_rows)) < 2 * sample_size
        ).orderBy(id_hash, "vector")
        # The hash sample can be empty only if nearly all rows share a few ids.
        sampled = (
            sampled.limit(sample_size).toArrow()
            or valid_rows.orderBy(id_hash, "vector").limit(1).toArrow()
        )
        sample = as_matrix(sampled["vector"], width)
        sample = sample[first_occurrence_mask(factorize_rows(sample))]
    n_centroids = min(
        math.isqrt(n_rows // settings.cell_rows) + 1, settings.max_centroids
    )
    codebooks = Codebooks.fit(sample, n_centroids)

    cell = map_column(
        lambda batch: {"cell": codebooks.cells(as_matrix(batch, codebooks.width))},
        "cell int",
        F.col("vector"),
    )
    indexed = valid_rows.withColumns(
        {"cell": cell["cell"], "lot": F.xxhash64(F.monotonically_increasing_id())}
    )
    entries = Workspace(vectors.sparkSession).result(indexed)
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.size**2, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(
        entries, codebooks, cell_sizes, sample[-settings.trial_queries :], settings
    )


def estimate_probes_for_recall(index: MultiIndex, k: int, recall: float) -> int:
    """Estimate how many non-empty cells to probe for the trial queries to reach the target ``recall`` at ``k``.

    Ground truth comes from one full scan of the entries. A ``recall`` of 1 probes every cell, giving an exact search.
    """
    trials = index.trials
    codebooks = index.codebooks
    is_occupied = (index.cell_sizes > 0).tolist()
    if recall >= 1:
        return len(is_occupied)

    def compute_exact_top_k(batch: pa.RecordBatch) -> Columns:
        ids, cells = numbers(batch, "vec_id", "cell")
        top_k = TopKAccumulator(
            trials, as_matrix(batch["vector"], codebooks.width), ids, k + 1
        )
        top_k.offer(np.arange(len(trials)), np.arange(len(ids)))
        trial_idx, entry_idx, scores = top_k.settle()
        return {
            "trial": trial_idx,
            "vec_id": ids[entry_idx],
            "cell": cells[entry_idx],
            "score": scores,
        }

    scored = map_slices(
        index.entries,
        compute_exact_top_k,
        "trial int, vec_id long, cell int, score double",
        by="vector",
    )
    # Skip rank 1, which is the trial query's self-match.
    ground_truth = (
        _select_top_k(scored, "trial", k + 1)
        .filter("rank > 1")
        .groupBy("trial")
        .agg(F.collect_list("cell"))
    )
    depths = []
    for trial_idx, true_cells in ground_truth.collect():
        probed = enumerate(
            filter(is_occupied.__getitem__, codebooks.traverse(trials[trial_idx])), 1
        )
        depths += islice(
            (depth for depth, cell in probed for _ in range(true_cells.count(cell))),
            len(true_cells),
        )
    return int(np.quantile(depths or [1], recall, method="higher"))


def _route_queries_to_blocks(
    index: MultiIndex,
    queries: DataFrame,
    probes: int,
    cell_offsets: np.ndarray,
    block_rows: int,
) -> DataFrame:
    """Return ``(block, key, vector, cells)`` for each query and each block that overlaps a cell it probes."""
    codebooks = index.codebooks

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        is_occupied = (np.diff(cell_offsets) > 0).tolist()
        for batch in batches:
            for row_idx, vector in enumerate(
                as_matrix(batch["vector"], codebooks.width)
            ):
                cells = np.sort(
                    np.fromiter(
                        islice(
                            filter(is_occupied.__getitem__, codebooks.traverse(vector)),
                            probes,
                        ),
                        int,
                    )
                )
                first_blocks = cell_offsets[cells] // block_rows
                block_counts = (
                    (cell_offsets[cells + 1] - 1) // block_rows - first_blocks + 1
                )
                blocks = concat_ranges(first_blocks, block_counts)
                run_starts = np.flatnonzero(run_start_mask(blocks))
                query_rows = batch.take(np.full(len(run_starts), row_idx))
                block_cells = lists(
                    np.repeat(cells, block_counts), np.append(run_starts, len(blocks))
                )
                yield {
                    "block": blocks[run_starts],
                    "key": query_rows["key"],
                    "vector": query_rows["vector"],
                    "cells": block_cells,
                }

    vector_type = queries.schema["vector"].dataType.simpleString()
    return map_partitions(
        queries,
        route_partition,
        f"block long, key string, vector {vector_type}, cells array<int>",
    )


def _assign_blocks(
    entries: DataFrame, cell_offsets: np.ndarray, block_rows: int
) -> DataFrame:
    """Assign each entry to a block using a random offset in its cell. The codebook size bounds the broadcast table."""
    cells = np.flatnonzero(np.diff(cell_offsets)).astype(np.int32)
    cell_ranges = pa.table(
        {
            "cell": cells,
            "start": cell_offsets[cells],
            "size": np.diff(cell_offsets)[cells],
        }
    )
    with_ranges = entries.join(
        F.broadcast(entries.sparkSession.createDataFrame(cell_ranges)), "cell"
    )
    return with_ranges.selectExpr(
        f"(start + pmod(lot, size)) div {block_rows} as block",
        "cell",
        "vec_id",
        "vector",
    )


def _rerank(
    entries: DataFrame, routed_queries: DataFrame, width: int, k: int
) -> DataFrame:
    """Return the top ``k`` entries from the probed cells for each query and block."""

    def rerank_block(block: pa.Table, queries: pa.Table) -> pa.Table:
        block = block.sort_by("cell")
        ids = block["vec_id"].to_numpy()
        entry_cells = block["cell"].to_numpy()
        top_k = TopKAccumulator(
            as_matrix(queries["vector"], width),
            as_matrix(block["vector"], width),
            ids,
            k,
        )
        probe_cells, probe_queries = (
            fn(queries["cells"]).to_numpy()
            for fn in (pc.list_flatten, pc.list_parent_indices)
        )
        order = np.argsort(probe_cells, kind="stable")
        cells, run_starts = np.unique(probe_cells[order], return_index=True)
        for cell, cell_queries in zip(
            cells, np.split(probe_queries[order], run_starts[1:])
        ):
            top_k.offer(
                cell_queries, np.arange(*np.searchsorted(entry_cells, [cell, cell + 1]))
            )
        query_idx, entry_idx, scores = top_k.settle()
        return pa.table(
            {
                "key": queries["key"].take(query_idx),
                "vec_id": ids[entry_idx],
                "score": scores,
            }
        )

    group_keys = ("block", "lane")
    n_partitions = get_shuffle_partitions(entries.sparkSession)
    left, right = (
        df.repartition(n_partitions, *group_keys).groupBy(*group_keys)
        for df in (entries, routed_queries)
    )
    return left.cogroup(right).applyInArrow(
        rerank_block, "key string, vec_id long, score double"
    )


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` in its ``probes`` nearest non-empty cells.

    Duplicate query vectors are searched once. To reduce skew, hot blocks are replicated and their queries are salted
    across the replicas (``lane``).
    """
    spark = queries.sparkSession
    max_rows = index.settings.block_rows
    cell_offsets = sizes_to_offsets(index.cell_sizes)
    block_rows = min(
        int(cell_offsets[-1]) // (2 * spark.sparkContext.defaultParallelism) + 1,
        max_rows,
    )
    with Workspace(spark) as workspace:
        keyed = _filter_valid_vectors(queries, id_col, vector_col).withColumn(
            "key", F.md5(F.col("vector").cast("string"))
        )
        valid_queries = workspace.table(keyed.withColumnRenamed("vec_id", "query_id"))
        distinct_queries = ensure_parallelism(
            workspace.table(valid_queries.drop("query_id").dropDuplicates(["key"])),
            "key",
        )
        # Use k + 1 because a query's self-match takes one result slot and may be the only entry in its cell.
        routed_queries = workspace.table(
            _route_queries_to_blocks(
                index, distinct_queries, max(probes, k + 1), cell_offsets, block_rows
            )
        )
        salt_counts = hint_broadcast_if_small(
            workspace.table(
                routed_queries.groupBy("block").agg(
                    F.ceil(F.count("*") / max_rows).alias("lanes")
                )
            )
        )
        replicas = _assign_blocks(index.entries, cell_offsets, block_rows).join(
            salt_counts, "block"
        )
        replicas = replicas.withColumn(
            "lane", F.expr("explode(sequence(0, lanes - 1))")
        ).drop("lanes")
        salted_queries = (
            routed_queries.join(salt_counts, "block")
            .withColumn("lane", F.expr("pmod(xxhash64(key), lanes)"))
            .drop("lanes")
        )
        scored = _rerank(replicas, salted_queries, index.codebooks.width, k + 1)

        # Rows with the same id and score share a dense rank, so they count only once toward the top k.
        rank = F.dense_rank().over(
            Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
        )
        nearest = workspace.table(
            scored.withColumn("place", rank).filter(F.col("place") <= k + 1).distinct()
        )
        neighbours = (
            valid_queries.select("query_id", "key")
            .join(nearest, "key")
            .filter("query_id != vec_id")
        )
        best_scores = neighbours.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        return workspace.result(
            _select_top_k(best_scores, "query_id", k).select(
                "query_id", "rank", "vec_id", "score"
            )
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.98,
    settings: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` approximate nearest neighbours.

    Both inputs have ``(vec_id, embedding)``. Rows with the query's own id are excluded, and ties go to the smaller id.
    With fewer than ``k`` candidates, all are returned. ``score`` is the exact cosine similarity in double precision.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a null or non-finite
    component. Shorter vectors are treated as zero-padded. A duplicate id appears once, with the highest score found
    for it. Other columns are ignored, and empty input returns no rows.
    """
    index = build_index(vectors, settings)
    return search(index, queries, k, estimate_probes_for_recall(index, k, recall))
