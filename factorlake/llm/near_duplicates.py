"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

1. Sketch each document once. Documents whose sketches match in a band share a bucket.
2. Deduplicate identical texts. Merge buckets around the same document into a neighbourhood, so that a pair is
   verified about once regardless of how many bands it shares.
3. Partition each neighbourhood into blocks of bounded size. A task compares the full shingle sets in a block and
   returns one edge per document rather than all matching pairs.
4. If there are several blocks, replicate the most representative (``central``) member to all of them. Members that
   do not connect to it are unmatched (``stray``).
5. Pages that share a template can produce many unmatched members. Shingles exclusive to one member cannot be in any
   intersection, so counting them rules out most of these pairs in linear time.
6. Compare the remaining members of such neighbourhoods using parity bitmaps, which take a few bits per shingle and fit
   thousands to a block. They give an upper bound on similarity, which splits the members into small candidate groups.
7. Compare the remaining unmatched members with each other and with all other members, block by block. Every candidate
   pair is therefore compared, pruned or already connected, with no cap on bucket size.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions.numeric import clip
from factorlake.llm import shingle_sets
from factorlake.llm.arrays import run_start_mask, hash_pair
from factorlake.llm.components import connected_components
from factorlake.llm.kernels import (
    Columns,
    lists,
    numbers,
    map_column,
    map_slices,
    map_sorted_groups,
)
from factorlake.llm.texts import Texts
from factorlake.session import hint_broadcast_if_small
from factorlake.workspace import Workspace

_MEMBER_COLUMNS = ["hood", "doc_id", "digest", "weight"]
# A tile is a single block or a pair of blocks within a neighbourhood.
_TILE_KEYS = ["hood", "left", "right"]
# Values of ``standing``: unmatched and may match any member, unmatched and can only match a smaller set, or connected.
_OPEN, _DISTANT, _CONNECTED = range(3)
# Parity bitmap sizing: bits per shingle, (min, max) bytes, and the number of bitmaps that count as one text in a block.
_MAP_BITS_PER_SHINGLE = 3
_MAP_BYTES = (32, 8192)
_MAPS_PER_TEXT = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability about ``(1 - s ** rows) ** bands``: by default one in two
    million at 0.8. The block sizes limit memory per task and never affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    rows: int = 6
    block_docs: int = 512
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if (
            min(
                self.shingle_words,
                self.bands,
                self.rows,
                self.block_docs,
                self.block_bytes,
            )
            < 1
        ):
            raise ValueError(
                "Shingles, bands, rows and blocks need a size of at least 1."
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        if self.bands * self.rows > shingle_sets.MAX_SKETCH_SIZE:
            raise ValueError(
                f"A sketch has at most {shingle_sets.MAX_SKETCH_SIZE} values."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an integer ratio, so that rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6)


def _compute_lsh_buckets(texts: pa.Array, similarity: SimilarityConfig) -> Columns:
    shingles, doc_idx, vocabulary = shingle_sets.build_shingle_sets(
        texts, similarity.shingle_words
    )
    hashes = shingle_sets.hash_shingles(shingles, vocabulary)
    sketches = shingle_sets.compute_similarity_sketches(
        hashes, doc_idx, len(texts), similarity.bands * similarity.rows
    )
    buckets = (
        shingle_sets.compute_band_keys(sketches, similarity.bands)
        .view(np.int64)
        .ravel()
    )
    return {
        "n_shingles": np.bincount(doc_idx, minlength=len(texts)),
        "buckets": lists(buckets, similarity.bands * np.arange(len(texts) + 1)),
    }


def _verify_candidates(tiles: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    ids, is_central = numbers(tiles, "doc_id", "central")
    roots = np.arange(len(ids))
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(*numbers(tiles, *_TILE_KEYS))), len(ids)]
    ):
        shingles, doc_idx, _ = shingle_sets.build_shingle_sets(
            tiles["text"][start:end], similarity.shingle_words
        )
        roots[start:end] = start + shingle_sets.find_similar_components(
            shingles, doc_idx, end - start, similarity.ratio
        )
    return {name: tiles[name] for name in _MEMBER_COLUMNS} | {
        "root": ids[roots],
        "stray": ~np.isin(roots, roots[is_central]),
    }


def _verified(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each member's component ``root`` per tile, flagged ``stray`` if not connected to the central member."""
    schema = (
        "hood long, doc_id long, digest binary, weight double, root long, stray boolean"
    )
    rows = tiles.select(*_MEMBER_COLUMNS, "left", "right", "central", "text")
    return map_sorted_groups(
        rows,
        partial(_verify_candidates, similarity=similarity),
        schema,
        _TILE_KEYS,
        ["doc_id"],
    )


def _candidates(sketches: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the smallest ``doc_id`` of each distinct text that shares a bucket.

    ``pivots`` holds the smallest id in each of its buckets that also contains a different text.
    """
    entries = sketches.select(
        "doc_id", "digest", "weight", "n_shingles", F.explode("buckets").alias("bucket")
    )
    has_multiple_texts = F.min(F.xxhash64("digest")) < F.max(F.xxhash64("digest"))
    buckets = entries.groupBy("bucket").agg(
        F.when(has_multiple_texts, F.min("doc_id")).alias("pivot"),
        F.count("*").alias("n"),
    )
    collisions = entries.join(
        hint_broadcast_if_small(workspace.table(buckets.filter("n > 1"))), "bucket"
    )
    return workspace.table(
        collisions.groupBy("digest", "weight", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"),
            F.collect_set("pivot").alias("pivots"),
            (F.avg("n") * F.size(F.collect_set("bucket"))).alias("typicality"),
        )
    )


def _build_neighbourhoods(
    candidates: DataFrame, texts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Group candidates and their texts into neighbourhoods (``hood``), so each bucket is fully contained in one."""
    pivot_lookup = candidates.select(
        F.col("doc_id").alias("pivot"), F.array_min("pivots").alias("hood")
    ).dropna()
    exploded = candidates.withColumn("pivot", F.explode("pivots")).drop("pivots")
    members = texts.join(hint_broadcast_if_small(exploded), ["doc_id", "digest"]).join(
        hint_broadcast_if_small(pivot_lookup), "pivot"
    )
    return workspace.table(members.drop("pivot").dropDuplicates(["hood", "digest"]))


def _hash_block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("digest"), F.col(n_blocks_col))


def _assign_diagonal_tiles(members: DataFrame) -> DataFrame:
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    blocks = F.explode(
        F.when(F.col("central"), all_blocks).otherwise(
            F.array(_hash_block_id("n_blocks"))
        )
    )
    return members.withColumn("left", blocks).withColumn("right", F.col("left"))


def _count_shingle_frequencies(
    members: pa.RecordBatch, similarity: SimilarityConfig
) -> Columns:
    """Return each shingle's document frequency per neighbourhood in the batch, plus one member that contains it."""
    hood_ids, member_ids = numbers(members, "hood", "member")
    shingles, doc_idx, vocabulary = shingle_sets.build_shingle_sets(
        members["text"], similarity.shingle_words
    )
    keys = hash_pair(
        shingle_sets.hash_shingles(shingles, vocabulary),
        hood_ids[doc_idx].view(np.uint64),
    )
    keys, first_idx, doc_freqs = np.unique(
        keys.view(np.int64), return_index=True, return_counts=True
    )
    return {
        "shingle": keys,
        "member": member_ids[doc_idx[first_idx]],
        "holders": doc_freqs,
    }


def _count_exclusive_shingles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count shingles unique to each member of a neighbourhood as ``n_private``. Hash collisions can only lower it."""
    count_fn = partial(_count_shingle_frequencies, similarity=similarity)
    schema = "shingle long, member long, holders int"
    partial_counts = map_slices(
        members.select("hood", "member", "text"), count_fn, schema, "text"
    )
    totals = partial_counts.groupBy("shingle").agg(
        F.min("member").alias("member"), F.sum("holders").alias("holders")
    )
    return (
        totals.filter("holders = 1")
        .groupBy("member")
        .agg(F.count("*").alias("n_private"))
    )


def _classify_and_prune_members(
    members: DataFrame,
    unmatched: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Add the ``standing`` column and drop unmatched members that cannot match anything in their neighbourhood.

    At threshold t, an intersection must cover at least t of each set and 2t / (1 + t) of the smaller one.
    Shingle counting is skipped when the unmatched members fit in one block, since comparing them is already linear.
    """
    members, unmatched = (
        df.withColumn("member", F.xxhash64("hood", "digest"))
        for df in (members, unmatched)
    )
    neighbourhoods = workspace.table(
        unmatched.groupBy("hood").agg((F.sum("weight") > 1).alias("crowded"))
    )
    members = members.join(hint_broadcast_if_small(neighbourhoods), "hood")
    exclusive_counts = _count_exclusive_shingles(members.filter("crowded"), similarity)
    unmatched_stats = workspace.table(
        unmatched.select("member").join(exclusive_counts, "member", "left").fillna(0)
    )

    (numerator, denominator), n_shingles = similarity.ratio.as_integer_ratio(), F.col(
        "n_shingles"
    )
    n_shared = n_shingles - F.col("n_private")
    status = (
        F.when(n_shared.isNull(), _CONNECTED)
        .when(n_shared * (denominator + numerator) >= n_shingles * 2 * numerator, _OPEN)
        .when(n_shared * denominator >= n_shingles * numerator, _DISTANT)
    )
    classified = members.join(
        hint_broadcast_if_small(unmatched_stats), "member", "left"
    ).withColumn("standing", status)
    return classified.filter("standing IS NOT NULL")


def _build_block_pairs(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Hash-partition each ``standing`` group into blocks and pair them with the blocks of the other groups.

    ``_OPEN`` blocks are also paired with themselves and each other.
    """
    window = Window.partitionBy("hood")
    block_counts = members.groupBy("hood", "standing").agg(
        F.ceil(F.sum("weight")).alias("n_own")
    )
    first_block = F.sum("n_own").over(window.orderBy("standing")) - F.col("n_own")
    n_skipped = F.when(F.col("standing") == _OPEN, 0).otherwise(F.col("n_own"))
    layout = block_counts.withColumns(
        {
            "first": first_block,
            "skipped": n_skipped,
            "n_met": F.sum("n_own").over(window) - n_skipped,
        }
    )
    with_layout = members.join(
        hint_broadcast_if_small(workspace.table(layout.filter("n_met > 0"))),
        ["hood", "standing"],
    )

    replicated = with_layout.withColumn(
        "nth", F.explode(F.sequence(F.lit(0), F.col("n_met") - 1))
    )
    block = F.col("first") + _hash_block_id("n_own")
    other_block = F.expr("if(nth < first, nth, nth + skipped)")
    return replicated.withColumns(
        {
            "block": block,
            "left": F.least(block, other_block),
            "right": F.greatest(block, other_block),
        }
    )


def _compute_parity_maps(
    members: pa.RecordBatch, similarity: SimilarityConfig
) -> Columns:
    shingles, doc_idx, vocabulary = shingle_sets.build_shingle_sets(
        members["text"], similarity.shingle_words
    )
    hashes = shingle_sets.hash_shingles(shingles, vocabulary)
    bitmaps = shingle_sets.build_parity_bitmaps(
        hashes, doc_idx, *numbers(members, "map_bytes")
    )
    return dict(zip(members.column_names, members.columns), map=bitmaps.to_arrow())


def _filter_candidates(tiles: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    hood_ids, left, right, block_ids, member_ids, sizes = numbers(
        tiles, *_TILE_KEYS, "block", "member", "n_shingles"
    )
    roots = np.arange(len(member_ids))
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(hood_ids, left, right)), len(member_ids)]
    ):
        bitmaps = Texts.of(tiles["map"][start:end]).data.reshape(end - start, -1)
        sides = (
            np.flatnonzero(block_ids[start:end] == side[start])
            for side in (left, right)
        )
        roots[start:end] = start + shingle_sets.find_candidate_components(
            bitmaps, sizes[start:end], *sides, similarity.ratio
        )
    has_candidate = np.bincount(roots)[roots] > 1
    group_ids = reduce(
        hash_pair, (key.view(np.uint64) for key in (member_ids[roots], left, right))
    ).view(np.int64)
    return {"member": member_ids[has_candidate], "hood": group_ids[has_candidate]}


def _split_large_neighbourhoods(
    members: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Split large neighbourhoods into smaller ones, so that every potentially similar pair still shares one."""
    map_bytes = F.ceil(
        clip(F.avg("n_shingles") * _MAP_BITS_PER_SHINGLE / 8, *_MAP_BYTES)
    ).alias("map_bytes")
    with_size = members.join(
        hint_broadcast_if_small(
            workspace.table(members.groupBy("hood").agg(map_bytes))
        ),
        "hood",
    )
    schema = "hood long, member long, standing int, n_shingles long, map binary"
    bitmaps = workspace.table(
        map_slices(
            with_size,
            partial(_compute_parity_maps, similarity=similarity),
            schema,
            "text",
        )
    )
    min_weight = 1 / (_MAPS_PER_TEXT * similarity.block_docs)
    weight = clip(2 * F.octet_length("map") / similarity.block_bytes, min_weight, 1.0)
    tiles = _build_block_pairs(
        bitmaps.withColumns({"weight": weight, "digest": F.col("member")}), workspace
    )
    tiles = tiles.select(*_TILE_KEYS, "block", "member", "n_shingles", "map")
    filter_fn = partial(_filter_candidates, similarity=similarity)
    groups = map_sorted_groups(
        tiles, filter_fn, "member long, hood long", _TILE_KEYS, ["member"]
    )
    return workspace.table(
        members.drop("hood").join(
            hint_broadcast_if_small(workspace.table(groups)), "member"
        )
    )


def _find_similarity_edges(
    members: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return edges that give each neighbourhood the same connected components as all its similar pairs would."""
    centre = F.max(F.struct("typicality", "digest"))["digest"].alias("centre")
    block_counts = members.groupBy("hood").agg(
        F.ceil(F.sum("weight")).alias("n_blocks"), centre
    )
    multi_block = hint_broadcast_if_small(
        workspace.table(block_counts.filter("n_blocks > 1"))
    )
    members = members.join(multi_block, "hood", "left").fillna(1, "n_blocks")
    members = members.withColumn("central", F.col("digest").eqNullSafe(F.col("centre")))

    verified = workspace.table(_verified(_assign_diagonal_tiles(members), similarity))
    unmatched = verified.filter("stray").join(multi_block, "hood", "left_semi")
    if not unmatched.isEmpty():
        classified = workspace.table(
            _classify_and_prune_members(members, unmatched, similarity, workspace)
        )
        if not (oversized := classified.filter("crowded")).isEmpty():
            classified = classified.filter("NOT crowded").unionByName(
                _split_large_neighbourhoods(oversized, similarity, workspace)
            )
        verified = verified.union(
            _verified(_build_block_pairs(classified, workspace), similarity)
        )
    return verified.select("doc_id", "root")


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``, which has ``doc_id`` and ``text``.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Each document is represented by its set of shingles,
    or by a single shingle of all its words if it is too short. Two documents match if their Jaccard similarity is at
    least the threshold. ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    A null text, or one without words, has an empty set and no matches. Rows with the same id are treated as one
    document, with the matches of all its texts. A row with a null id has no matches or component, and is kept. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    sketch = map_column(
        partial(_compute_lsh_buckets, similarity=similarity),
        "n_shingles long, buckets array<long>",
        F.col("text"),
    )
    # Fraction of a block's capacity that a document uses.
    weight = clip(
        F.octet_length("text") / similarity.block_bytes, 1 / similarity.block_docs, 1.0
    )
    with Workspace(docs.sparkSession) as workspace:
        sketches = texts.select(
            "doc_id", "digest", weight.alias("weight"), sketch.alias("sketch")
        )
        sketches = workspace.table(
            sketches.select("doc_id", "digest", "weight", "sketch.*")
        )
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        candidates = _candidates(valid_sketches, workspace)
        exact_duplicates = valid_sketches.join(
            hint_broadcast_if_small(candidates.selectExpr("digest", "doc_id AS root")),
            "digest",
        )
        edges = _find_similarity_edges(
            _build_neighbourhoods(candidates, texts, workspace), similarity, workspace
        )
        components = connected_components(
            edges.union(exact_duplicates.select("doc_id", "root")), workspace
        )
        components = hint_broadcast_if_small(components.toDF("doc_id", "root"))
        return workspace.result(
            sketches.join(components, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                F.coalesce("root", "doc_id").alias("component_id"),
                F.col("root").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`near_duplicate_groups` group, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    row_counts = (
        near_duplicate_groups(docs, similarity).groupBy("doc_id", "kept").count()
    )
    workspace = Workspace(docs.sparkSession)
    affected_ids = workspace.result(
        row_counts.filter("NOT kept OR count > 1").dropna().drop("count")
    )
    deduplicated = docs.join(
        hint_broadcast_if_small(affected_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = affected_ids.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_docs = docs.join(
            hint_broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            repeated_docs.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(docs.schema)
